"""Output storage: dated report bundles, atomically updated tables, and scratch space."""
