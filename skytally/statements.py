"""Reference SQL statements that define each query's expected result.

A `NAME.sql` file next to a query's code defines its result in DuckDB SQL, without regard for
scalability. The tests compare each query's output with that of its reference statement.
"""

import re
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\{\{ (\w+) \}\}")


def list_statement_files() -> dict[str, Path]:
    """Return the path of every SQL file in the package, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_includes(sql: str) -> str:
    """Replace each `{{ name }}` placeholder with the named statement in parentheses."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{statement(match[1])})", sql)


def statement(name: str) -> str:
    """Load the named statement with includes expanded, to run over views of the landed tables."""
    return expand_includes(list_statement_files()[name].read_text(encoding="utf-8"))
