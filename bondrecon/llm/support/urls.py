"""Extract a URL's host and path. Both are empty if the URL is null or has no ``://``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract

from bondrecon.llm.support.words import ascii_lower

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://``, up to ``/``, ``?`` or ``#``."""
    return ascii_lower(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Return the text after the host, up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)
