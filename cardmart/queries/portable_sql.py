"""Reference implementations of the queries in DuckDB SQL, used to validate the Spark results.

Each file in ``sql/`` contains one SELECT and is named after its result. It can read the data directory's
tables as views, and the results of the other files declared as dependencies in its ``-- uses:`` line.
"""

from __future__ import annotations

import re
from pathlib import Path

_FOLDER = Path(__file__).parent / "sql"
_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def load_statements(*extra_dirs: Path) -> dict[str, str]:
    """Return a self-contained statement for each SQL file, keyed by name, with dependencies included as CTEs."""
    paths = (
        path
        for sql_dir in (_FOLDER, *extra_dirs)
        for path in sorted(sql_dir.rglob("*.sql"))
    )
    sql_by_name = {path.stem: path.read_text(encoding="utf-8") for path in paths}

    def resolve_dependencies(name: str) -> list[str]:
        direct_deps = [
            dep
            for line in _USES_PATTERN.findall(sql_by_name[name])
            for dep in line.split(", ")
        ]
        return list(
            dict.fromkeys(
                [
                    *(
                        transitive_dep
                        for dep in direct_deps
                        for transitive_dep in resolve_dependencies(dep)
                    ),
                    name,
                ]
            )
        )

    def build_statement(name: str) -> str:
        ctes = ",\n".join(
            f"{cte_name} AS MATERIALIZED (\n{sql_by_name[cte_name]})"
            for cte_name in resolve_dependencies(name)
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_statement(name) for name in sql_by_name}
