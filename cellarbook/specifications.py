"""SQL specifications of each job's expected output, run in DuckDB against the archive tables.

Each is stored in the ``sql`` folder next to its job. They favour clarity over scalability and share no code with
the jobs, so the tests use them as independent reference implementations. A statement may reference another by name.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def list_specification_names() -> list[str]:
    """Return the sorted names of all SQL specifications."""
    return sorted(_load_statements())


def build_specification_query(name: str) -> str:
    """Build a single query for the specification ``name``, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{dep} AS (\n{_load_statements()[dep]})" for dep in _resolve_dependencies(name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"


def _resolve_dependencies(name: str) -> list[str]:
    table_refs = re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    dependencies = [
        dep
        for table in table_refs
        if table in _load_statements()
        for dep in _resolve_dependencies(table)
    ]
    return list(dict.fromkeys([*dependencies, name]))
