"""Reference implementations of the jobs in plain DuckDB SQL, used to cross-check results in tests.

Each statement lives in the `sql` folder next to its job and reads the input tables by name.
It can reference another statement as a subquery with `${its_name}`. Run them with the time zone set to UTC.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("**/sql/*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements."""
    return sorted(_SQL_FILES)


def render_statement(name: str) -> str:
    """Return a statement's SQL with referenced statements recursively inlined as subqueries."""
    sql = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{render_statement(match[1])})", sql
    )
