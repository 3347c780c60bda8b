"""The queries restated in DuckDB's SQL, as a second opinion that shares no code with the jobs."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def plain_sql(name: str) -> str:
    """The statement in ``<name>.sql``, with each ``{{other}}`` in it replaced by that statement."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda other: f"(\n{plain_sql(other[1])})",
        _SQL_FILES[name].read_text("utf-8"),
    )


def has_plain_sql(name: str) -> bool:
    return name in _SQL_FILES
