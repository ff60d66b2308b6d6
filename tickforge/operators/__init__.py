"""DataFrame operators: dedup, reshaping, bars, incremental filters, data tests, audits."""
