"""Reports that reconcile the book against the feeds: mismatches, coverage and valuation."""
