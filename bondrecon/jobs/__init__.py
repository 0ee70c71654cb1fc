"""Batch jobs that write the three scheduled reports and maintain stored tables."""
