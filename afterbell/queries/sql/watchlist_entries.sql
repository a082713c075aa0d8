-- uses: distinct_calls
-- The stored and the added watchlist rows, and whether a removal deletes them.
SELECT e.*, EXISTS (
    SELECT 1 FROM distinct_calls r
    WHERE r.tool = 'remove_from_watchlist' AND r.user_email = e.user_email AND r.ticker = e.ticker
        AND (coalesce(r.watchlist_name, '') = '' OR lower(r.watchlist_name) = lower(e.watchlist))
        AND (e.call_id IS NULL OR (r.called_at, r.call_id) > (e.added_at, e.call_id))
) AS removed
FROM (
    SELECT id AS origin, user_email, watchlist, ticker, added_at, NULL::BIGINT AS call_id FROM watchlists
    UNION ALL
    SELECT 'call:' || call_id, user_email, coalesce(watchlist_name, 'My Watchlist'), ticker, called_at, call_id
    FROM distinct_calls
    WHERE tool = 'add_to_watchlist' AND ticker IS NOT NULL
) e
