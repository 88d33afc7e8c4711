"""Reference SQL definitions of the queries, in the DuckDB dialect, used to validate the Spark plans.

Each definition is a ``.sql`` file next to its query's module. A directive such as
``-- uses: dm_revizion`` includes other definitions as CTEs of the same name.
"""

from __future__ import annotations

import re
from pathlib import Path

_USES_DIRECTIVE = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_definition_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def load_sql_definition(name: str) -> str:
    """Return the definition as a single statement, with its dependencies inlined as CTEs.

    The statement expects views named after the input tables.
    """
    sql = find_definition_files()[name].read_text(encoding="utf-8")
    uses_match = _USES_DIRECTIVE.search(sql)
    if uses_match is None:
        return sql
    ctes = ",\n".join(
        f"{dep} AS (\n{load_sql_definition(dep)})" for dep in uses_match[1].split(", ")
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql})\n"
