"""Reference SQL definitions of the queries, in DuckDB's dialect.

Definitions live in each package's `sql` directory and are written independently of the Spark code so that tests
can compare the two. A `-- uses: a, b` directive includes other definitions as CTEs.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_FOLDERS = tuple(sorted(Path(__file__).parent.glob("*/sql")))


def _find_sql_files(extra_folders: Sequence[Path]) -> dict[str, Path]:
    return {
        path.stem: path
        for folder in (*_FOLDERS, *extra_folders)
        for path in folder.glob("*.sql")
    }


def defined_names(extra_folders: Sequence[Path] = ()) -> set[str]:
    """Return the names of all SQL definitions."""
    return set(_find_sql_files(extra_folders))


def definition(name: str, extra_folders: Sequence[Path] = ()) -> str:
    """Build the query in `name.sql` with its dependencies as CTEs. It expects views named after the input tables."""
    paths = _find_sql_files(extra_folders)
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        for directive in re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE):
            for dependency in directive.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
