"""Reference SQL statements, in DuckDB's dialect, that define the expected result of each job and report."""

import re
from functools import cache
from pathlib import Path

import daymark

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)}}")


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(daymark.__file__).parent.rglob("*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _find_sql_files()


def expand_includes(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in the SQL with the named statement."""
    return _INCLUDE_PATTERN.sub(lambda match: f"\n{load_statement(match[1])}\n", sql)


def load_statement(name: str) -> str:
    """Load the named SQL statement and recursively expand its includes."""
    return expand_includes(_find_sql_files()[name].read_text(encoding="utf-8"))
