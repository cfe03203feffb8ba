"""Reference implementations of the jobs in plain DuckDB SQL over the market tables.

The queries favour clarity and correctness over performance; the tests compare job output against them. Each file
declares its dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_sql(name: str, sql_dir: Path = SQL_DIR) -> str:
    """Load ``<sql_dir>/<name>.sql`` as a self-contained query, with its dependencies inlined as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        path = sql_dir / f"{cte_name}.sql"
        query = (path if path.exists() else SQL_DIR / path.name).read_text()
        for line in re.findall(r"^-- uses: (.+)$", query, re.MULTILINE):
            for dependency in line.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, query)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS (\n{query})" for cte_name, query in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
