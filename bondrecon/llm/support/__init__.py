"""Shared utilities for corpus operators: tokenisation, packed shuffles and staging tables."""
