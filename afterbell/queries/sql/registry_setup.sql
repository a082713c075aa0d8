SELECT * REPLACE (TIMESTAMPTZ '2025-03-05 00:00:00+00' AS added_at) FROM ticker_config
