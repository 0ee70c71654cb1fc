"""Spark MLlib models for validating booked spreads and quoted prices."""
