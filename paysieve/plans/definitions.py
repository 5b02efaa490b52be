"""Reference SQL for the jobs' results, written in DuckDB's dialect against the input tables.

The queries favour clarity over scalability, and the tests compare job output against them. In a file under
`sql/`, `$other` expands to `other.sql` as a subquery.
"""

import re
from importlib.resources import files

_SQL_DIR = files(__package__) / "sql"


def exists(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def sql(name: str) -> str:
    """Return the query for `name` with all `$other` references recursively inlined."""
    template = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$(\w+)", lambda match: f"(\n{sql(match[1])})", template)
