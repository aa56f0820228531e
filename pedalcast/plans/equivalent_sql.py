"""Equivalent DuckDB SQL for the queries, used to verify their results independently.

``sql/<query>.sql`` defines one query over views named after the tables. A statement may reference
other statements and the shared CTEs in ``sql/steps`` by file name.
"""

import re
from importlib import resources
from importlib.resources.abc import Traversable


def load_statements() -> dict[str, str]:
    """Return each query's SQL by name, with its dependencies included as CTEs."""
    sql_dir = resources.files(__package__) / "sql"
    queries = _read_sql_files(sql_dir)
    sql_by_name = queries | _read_sql_files(sql_dir / "steps")
    return {name: _build_query_with_ctes(name, sql_by_name) for name in queries}


def _read_sql_files(directory: Traversable) -> dict[str, str]:
    sql_files = sorted(
        (entry for entry in directory.iterdir() if entry.name.endswith(".sql")), key=str
    )
    return {
        entry.name.removesuffix(".sql"): entry.read_text("utf-8") for entry in sql_files
    }


def _build_query_with_ctes(name: str, sql_by_name: dict[str, str]) -> str:
    def resolve_dependencies(cte_name: str) -> list[str]:
        sources = re.findall(r"\b(?:FROM|JOIN) (\w+)", sql_by_name[cte_name])
        return [
            *[
                dep
                for source in sources
                if source in sql_by_name
                for dep in resolve_dependencies(source)
            ],
            cte_name,
        ]

    ctes = [
        f"{cte_name} AS (\n{sql_by_name[cte_name]})"
        for cte_name in dict.fromkeys(resolve_dependencies(name))
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
