-- uses: watchlist_entries
SELECT origin AS id, user_email, watchlist, ticker, added_at
FROM watchlist_entries
WHERE call_id IS NULL AND NOT removed
