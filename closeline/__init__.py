"""Daily market-price jobs on Spark: profile raw per-ticker JSON dumps, normalize them
into typed bars, select tickers by history, assemble a long panel and add returns, and
keep bar tables current from a record feed."""
