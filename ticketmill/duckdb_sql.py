"""Second statements of the queries, in DuckDB's SQL, against which the tests compare them.

Each package keeps them in its `sql` folder, one file per query. A file may read a shared relation
of this package's own `sql` folder by writing its name in double braces: `FROM {{processed}}`.
"""

import re
from collections.abc import Callable
from importlib import resources

_RELATION_PLACEHOLDER = re.compile(r"\{\{(\w+)(?: ([^{}]+))?\}\}")


def expand_relations(sql: str) -> str:
    """Replace each `{{relation}}` or `{{relation source}}` with that relation as a subquery.

    `source` fills the relation's `$source` and defaults to the `tickets` table.
    """

    def subquery(match: re.Match) -> str:
        text = (resources.files("ticketmill") / "sql" / f"{match[1]}.sql").read_text(
            encoding="utf-8"
        )
        return f"(\n{expand_relations(text.replace('$source', match[2] or 'tickets'))})"

    return _RELATION_PLACEHOLDER.sub(subquery, sql)


def duckdb_sql(query: Callable) -> str | None:
    """The self-contained statement for a query function, or None if SQL cannot state its result."""
    package = query.__module__.rpartition(".")[0]
    if not package:
        return None
    file = resources.files(package) / "sql" / f"{query.__name__}.sql"
    return (
        expand_relations(file.read_text(encoding="utf-8")) if file.is_file() else None
    )
