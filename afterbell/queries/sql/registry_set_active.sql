SELECT * REPLACE (CASE WHEN ticker = 'OVZUNT' THEN false WHEN sector = 'Finance' THEN true ELSE active END AS active)
FROM ticker_config
