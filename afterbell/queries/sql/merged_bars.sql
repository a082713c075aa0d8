-- uses: parsed_bars
SELECT * EXCLUDE (raw_json), NULL::BOOLEAN AS otc
FROM raw_price_snapshots ANTI JOIN parsed_bars USING (ticker, snapshot_date)
UNION ALL
SELECT p.* EXCLUDE (wins) FROM parsed_bars p LEFT JOIN raw_price_snapshots USING (ticker, snapshot_date) WHERE wins
