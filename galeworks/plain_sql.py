"""Load the reference DuckDB SQL that defines each query's expected result.

The ``.sql`` files live next to the queries and are written for clarity on a single machine, not
for scale. A file declares its dependencies in a comment such as ``-- uses: history_clean`` and
can then query them as tables.
"""

import re
from functools import cache
from pathlib import Path

USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


@cache
def _files() -> dict[str, Path]:
    return {path.stem: path for path in sorted(Path(__file__).parent.rglob("*.sql"))}


def names() -> list[str]:
    """Return the names of all reference statements."""
    return list(_files())


def _resolve_dependencies(name: str) -> dict[str, str]:
    sql = _files()[name].read_text(encoding="utf-8").strip()
    ctes: dict[str, str] = {}
    for line in USES_PATTERN.findall(sql):
        for dependency in line.split(","):
            ctes |= _resolve_dependencies(dependency.strip())
    return ctes | {name: sql}


def build_statement(name: str) -> str:
    """Build a self-contained query over the landing tables, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql}\n)"
        for cte_name, sql in _resolve_dependencies(name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
