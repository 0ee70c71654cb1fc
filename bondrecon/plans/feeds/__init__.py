"""Quote feed reports: latest quotes, data quality and per-bond history."""
