"""Reference SQL implementations of the queries, in DuckDB's dialect.

Each package keeps them in its ``sql`` folder. They favour clarity over speed, and the tests
compare the Spark jobs with them. A ``${name}`` placeholder includes another statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(\w+)\}")


def load_sql(name: str) -> str:
    """Load the SQL statement ``name`` and recursively expand its includes."""
    for path in Path(__file__).parent.glob(f"*/sql/{name}.sql"):
        sql = path.read_text(encoding="utf-8")
        return _INCLUDE_PATTERN.sub(lambda match: load_sql(match[1]), sql)
    raise KeyError(f"no SQL statement is called {name!r}")
