"""Reference SQL specifications for the built-in queries.

Each ``sql`` directory holds DuckDB statements, written for clarity rather than scale, that the
tests compare with the Spark results. A spec named after a query defines its full expected result.
``${name}`` in a statement includes the statement in ``name.sql``.
"""

import re
from functools import cache
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def _find_spec_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_spec(name: str) -> bool:
    """Return whether a SQL spec exists for ``name``."""
    return name in _find_spec_files()


def load_spec_sql(name: str) -> str:
    """Load the SQL spec for ``name``, recursively expanding its includes."""
    sql = _find_spec_files()[name].read_text(encoding="utf-8")
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_spec_sql(match[1])})", sql)
