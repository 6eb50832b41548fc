"""Plain SQL reference implementations of the queries.

Each query has a ``.sql`` file of the same name next to its code, written in DuckDB's dialect over
views named after the snapshot tables. The statements use flat tables, joins and windows and are
not tuned for scale, so they share no logic with the Spark code; the tests compare the two.

A statement can select from others by declaring them in a ``-- uses: a, b`` line. It can also
inline one as a subquery with ``${name}``, to run it against a table that it has redefined.
"""

from __future__ import annotations

import re
from functools import cache
from graphlib import TopologicalSorter
from pathlib import Path

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_EMBED_PATTERN = re.compile(r"\$\{(\w+)\}")


@cache
def stated_results() -> dict[str, str]:
    """Return the SQL text of every reference statement, keyed by name."""
    paths = Path(__file__).parent.rglob("*.sql")
    return {path.stem: path.read_text(encoding="utf-8") for path in paths}


def resolve_sql(name: str) -> str:
    """Build a standalone statement, with dependencies as CTEs and placeholders inlined."""
    resolved, deps, pending = {}, {}, [name]
    while pending:
        current = pending.pop()
        sql = stated_results()[current]
        resolved[current] = _EMBED_PATTERN.sub(
            lambda match: f"({resolve_sql(match[1])})", sql
        )
        deps[current] = [
            dep for line in _USES_PATTERN.findall(sql) for dep in line.split(", ")
        ]
        pending += [dep for dep in deps[current] if dep not in resolved]
    order = TopologicalSorter(deps).static_order()
    # Materialize each CTE so that every reference to it sees the same row numbers.
    ctes = ",\n".join(
        f"{table} AS MATERIALIZED (\n{resolved[table]})" for table in order
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
