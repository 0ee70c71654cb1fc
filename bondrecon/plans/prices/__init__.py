"""Price reports: per-bond time series, market-wide statistics and broker comparisons."""
