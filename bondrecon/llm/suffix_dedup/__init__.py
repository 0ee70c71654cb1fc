"""Byte-level substring deduplication using suffix ranks built by distributed prefix doubling."""
