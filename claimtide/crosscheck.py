"""Reference SQL queries for validating job output on a second engine.

Queries live in each package's ``sql`` folder. They target DuckDB, read the source tables and assume
the default settings. A ``{name}`` placeholder references another query by name.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def expand_placeholders(sql: str) -> str:
    """Replace each ``{name}`` placeholder with the named query as a subquery."""
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{get_crosscheck_sql(match[1])})", sql
    )


def get_crosscheck_sql(name: str) -> str:
    """Return the SQL for ``name`` with all placeholders expanded."""
    return expand_placeholders(_files()[name].read_text(encoding="utf-8"))


def has_crosscheck(name: str) -> bool:
    """Return whether a cross-check query exists for ``name``."""
    return name in _files()
