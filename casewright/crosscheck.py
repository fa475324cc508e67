"""Reference queries in DuckDB SQL, used to verify job results independently.

Each query is stored next to its job as ``<name>.sql`` and references the input tables by name.
An ``${other}`` placeholder expands to the query of that name, as a subquery. Timestamps are
returned as timezone-naive UTC.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def names() -> list[str]:
    return sorted(_files())


def build_sql_statement(name: str) -> str:
    """Return the SQL for a job or a shared step, with all placeholders expanded."""
    sql = _files()[name].read_text(encoding="utf-8").strip()
    return re.sub(
        r"\$\{(\w+)}", lambda match: f"(\n{build_sql_statement(match[1])}\n)", sql
    )
