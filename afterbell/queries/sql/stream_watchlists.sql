-- uses: watchlist_entries
SELECT origin, user_email, watchlist, ticker, added_at FROM watchlist_entries WHERE NOT removed
