"""Reconcile a catastrophe-bond book against broker and market-data feeds on Apache Spark."""

__version__ = "0.1.0"
