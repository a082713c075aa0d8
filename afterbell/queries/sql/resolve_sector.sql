-- uses: silver_companies
SELECT ticker, name, exchange_name,
    coalesce((SELECT min(r.sector) FROM ticker_config r WHERE r.ticker = c.ticker), sic_description) AS sector,
    market_cap_billions
FROM silver_companies c
