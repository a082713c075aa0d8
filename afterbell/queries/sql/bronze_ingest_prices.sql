-- uses: merged_bars
SELECT * EXCLUDE (otc) FROM merged_bars
