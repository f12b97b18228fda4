"""Reference DuckDB queries for each job's expected output, stored in the ``sql`` directory next to the job's code.

The queries favor clarity over speed, and the tests compare the Spark results against them.
A ``${name}`` placeholder expands to the query with that name.
"""

from __future__ import annotations

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_expected_sql(name: str) -> bool:
    return name in _SQL_FILES


def load_expected_sql(name: str) -> str:
    """Load the named query, recursively expanding references to other queries."""
    template = Template(_SQL_FILES[name].read_text(encoding="utf-8"))
    return template.safe_substitute(
        {
            dependency: load_expected_sql(dependency)
            for dependency in template.get_identifiers()
        }
    )
