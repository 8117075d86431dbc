"""Reference SQL for the jobs whose result SQL can state exactly.

Each ``.sql`` file beside this module computes one job's result in DuckDB
over views named after the landed tables.  A file may use another job's
result by that job's name (``silver_transactions``, ``unusual_country``
...); such results are inlined as common table expressions, so every
entry is standalone.
"""

from __future__ import annotations

import os
import re

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# SQL files that state a building block rather than a job's result.
HELPERS = {"current_labels"}


def _names(dirs: tuple[str, ...] = (SQL_DIR,)) -> list[str]:
    return sorted({f[:-4] for d in dirs for f in os.listdir(d) if f.endswith(".sql")})


def _read(name: str, dirs: tuple[str, ...] = (SQL_DIR,)) -> str:
    for d in dirs:
        path = os.path.join(d, f"{name}.sql")
        if os.path.exists(path):
            with open(path) as fh:
                return fh.read().strip().rstrip(";")
    raise FileNotFoundError(name)


def _strip_comments(sql: str) -> str:
    return "\n".join(line for line in sql.splitlines() if not line.lstrip().startswith("--"))


def _dependencies(sql: str, own: str, dirs: tuple[str, ...]) -> list[str]:
    found = []
    for dep in _names(dirs):
        if dep != own and re.search(rf"\b{dep}\b", sql):
            found.append(dep)
    return found


def standalone(name: str, dirs: tuple[str, ...] = (SQL_DIR,)) -> str:
    """The SQL of ``name`` with the results it uses inlined as CTEs, looked up in ``dirs``."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _dependencies(_strip_comments(_read(n, dirs)), n, dirs):
            if dep not in order:
                visit(dep)
                order.append(dep)

    visit(name)
    body = _strip_comments(_read(name, dirs))
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip_comments(_read(d, dirs))}\n)" for d in order)
    return f"WITH {ctes}\nSELECT * FROM (\n{body}\n)"


def oracle_queries(extra_dirs: tuple[str, ...] = ()) -> dict[str, str]:
    """Standalone DuckDB SQL per job name; ``extra_dirs`` add more SQL files that may use these."""
    dirs = tuple(extra_dirs) + (SQL_DIR,)
    return {n: standalone(n, dirs) for n in _names(dirs) if n not in HELPERS}
