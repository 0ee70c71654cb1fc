"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Query = Callable[..., DataFrame]

TOPICS = (
    "plans.book",
    "plans.reconciliation",
    "plans.weekly",
    "plans.feeds",
    "plans.prices",
    "sources",
    "jobs",
    "streaming",
    "models",
)


def get_topic_queries(topic: str) -> dict[str, Query]:
    """Return the public functions of a topic's ``queries`` module, keyed by name.

    Each function takes a SparkSession and a data directory.
    """
    module = import_module(f"bondrecon.{topic}.queries")
    return {
        name: query
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all topics, keyed by name."""
    return {
        name: query
        for topic in TOPICS
        for name, query in get_topic_queries(topic).items()
    }
