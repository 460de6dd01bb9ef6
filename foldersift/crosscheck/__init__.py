"""Independent DuckDB SQL reference implementations of the exact queries.

The reference for ``package.module.query`` is ``package/sql/query.sql``. It reads an export's
tables as views of the same names, and favors readability over scalability. A header line such
as ``-- uses: paths, files`` includes shared CTEs from the ``relations`` directory.
"""

import inspect
from collections.abc import Callable
from pathlib import Path

_RELATIONS_DIR = Path(__file__).parent / "relations"
_USES_PREFIX = "-- uses:"


def get_reference_sql(query: Callable) -> str | None:
    """Return the complete reference SQL for a named query, or None if it has none."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        prepend_relations(path.read_text(encoding="utf-8")) if path.exists() else None
    )


def prepend_relations(statement: str) -> str:
    """Prepend the statement's shared relations and their transitive dependencies as CTEs."""
    relations: dict[str, str] = {}

    def collect_dependencies(sql: str) -> None:
        header = sql.partition("\n")[0]
        names = (
            header.removeprefix(_USES_PREFIX).split(",")
            if header.startswith(_USES_PREFIX)
            else []
        )
        for name in map(str.strip, names):
            body = (_RELATIONS_DIR / f"{name}.sql").read_text(encoding="utf-8")
            collect_dependencies(body)
            relations[name] = body

    collect_dependencies(statement)
    if not relations:
        return statement
    ctes = ",\n".join(f"{name} AS (\n{body})" for name, body in relations.items())
    return f"WITH {ctes}\nSELECT * FROM (\n{statement}\n)"
