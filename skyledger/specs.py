"""Reference SQL specs that define the expected result of each query.

The ``.sql`` files next to the code are written for DuckDB and favor clarity over scalability. The tests
compare each query with its spec. In a spec, the placeholder ``{readings}`` refers to the result of
``readings.sql``, and ``{months_of(readings)}`` to the result of ``months_of.sql`` with the readings as its
``input`` table. Timestamps are returned as timezone-naive UTC values.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def get_spec_sql(name: str) -> str:
    """Return ``<name>.sql`` with placeholders resolved to CTEs, to run over views named after the input tables."""
    ctes: dict[str, str] = {}

    def add_cte(reference: str) -> str:
        spec_name, _, argument = reference.partition("(")
        sql = _load_statements()[spec_name].replace(
            "FROM input", f"FROM {{{argument[:-1]}}}"
        )
        ctes[reference] = re.sub(
            r"\{([a-z_()]+)\}", lambda match: add_cte(match.group(1)), sql
        )
        return f'"{reference}"'

    root_cte = add_cte(name)
    return (
        "WITH "
        + ", ".join(f'"{cte}" AS (\n{sql})' for cte, sql in ctes.items())
        + f"\nSELECT * FROM {root_cte}"
    )
