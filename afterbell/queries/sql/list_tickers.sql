SELECT active, sector, ticker, name FROM ticker_config ORDER BY active DESC, sector NULLS LAST, ticker
