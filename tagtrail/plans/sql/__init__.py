"""Reference implementations of the jobs in plain DuckDB SQL, not designed to scale.

`<job>.sql` defines the expected output of the job with that name, and the tests compare the two. Files in `shared`
define relations used by several queries. A file depends on another by referencing its name after FROM or JOIN.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SQL_FILES = {path.stem: path for path in _SQL_DIR.rglob("*.sql")}


def list_sql_jobs() -> list[str]:
    """List the jobs that have a reference SQL query."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_query(name: str) -> str:
    """Build a self-contained query for a relation, reading from views named after the data directory's tables."""
    ctes: dict[str, str] = {}

    def add_cte(relation: str) -> None:
        sql = _SQL_FILES[relation].read_text("utf-8")
        for dependency in re.findall(r"\b(?:FROM|JOIN) (\w+)", sql):
            if dependency in _SQL_FILES and dependency not in ctes:
                add_cte(dependency)
        ctes[relation] = sql

    add_cte(name)
    cte_clauses = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_clauses}\nSELECT * FROM {name}"
