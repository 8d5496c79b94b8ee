"""Reference implementations of the queries in plain DuckDB SQL, not optimized for scale.

The statements live in the `sql` folders next to the queries, and the tests compare their results. A statement
references input tables by name and declares its dependencies on other statements with `-- uses: first, second`.
"""

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.rglob("sql/*.sql"))
    }


def names() -> list[str]:
    """Return the names of all statements, including shared dependencies."""
    return list(_find_sql_files())


def build_statement(name: str) -> str:
    """Build a self-contained SQL statement with its dependencies inlined as common table expressions."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _find_sql_files()[cte_name].read_text(encoding="utf-8")
        for dependency in re.findall(
            r"\w+", " ".join(re.findall(r"^-- uses: (.*)$", sql, re.MULTILINE))
        ):
            add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
