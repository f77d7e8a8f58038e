"""Load the DuckDB reference SQL used to validate the named queries.

The SQL favours clarity over scalability and shares no code with the Spark implementation. It
expects each table to be registered as a view of the same name. A file declares its dependencies
on other files with a ``-- uses: a, b`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_sql_files(*extra_dirs: Path) -> dict[str, Path]:
    """Return the ``.sql`` files in this package and ``extra_dirs``, keyed by file stem."""
    return {
        path.stem: path
        for directory in (Path(__file__).parent, *extra_dirs)
        for path in directory.rglob("*.sql")
    }


def load_duckdb_sql(name: str, *extra_dirs: Path) -> str:
    """Load ``<name>.sql`` from this package or ``extra_dirs``, including its dependencies as CTEs."""
    files = find_sql_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = files[cte_name].read_text(encoding="utf-8")
        for dependencies in _USES_PATTERN.findall(sql):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
