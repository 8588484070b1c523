"""Reference SQL (DuckDB dialect) for the jobs that produce exact results.

Each ``sql/JOB.sql`` is stored next to its job's module. The library never runs these statements; they document
the expected results independently of the Spark code, and the tests compare the two.
"""

import re
from collections.abc import Sequence
from pathlib import Path

_PACKAGE = Path(__file__).parent


def _read_folders(packages: Sequence[str], pattern: str) -> dict[str, str]:
    paths = (
        path
        for package in packages
        for path in sorted((_PACKAGE / package).glob(pattern))
    )
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def _resolve_dependencies(sql: str, ctes: dict[str, str]) -> list[str]:
    """Return the shared CTEs that a statement references, directly or transitively, in dependency order."""
    direct_deps = [
        name for name in re.findall(r"(?:FROM|JOIN)\s+(\w+)", sql) if name in ctes
    ]
    return list(
        dict.fromkeys(
            dep
            for name in direct_deps
            for dep in (*_resolve_dependencies(ctes[name], ctes), name)
        )
    )


def sql_statements(packages: Sequence[str] = ("plans", "streaming")) -> dict[str, str]:
    """Return the SQL for each job in ``packages``, with its ``sql/shared`` dependencies prepended as CTEs."""
    ctes = _read_folders(packages, "sql/shared/*.sql")
    statements = {}
    for job, sql in _read_folders(packages, "sql/*.sql").items():
        cte_sql = ",\n".join(
            f"{name} AS (\n{ctes[name]})" for name in _resolve_dependencies(sql, ctes)
        )
        statements[job] = f"WITH {cte_sql}\nSELECT * FROM (\n{sql})" if cte_sql else sql
    return statements
