"""Reference implementations of the queries, written in plain DuckDB SQL over an archive's tables.

Each package keeps these statements in its ``sql`` folder. They favor readability over scalability, and the tests
compare the Spark jobs' results against them. A ``{{name}}`` placeholder includes the named statement as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def defined_names() -> dict[str, Path]:
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql_definition(name: str) -> str:
    """Load the named SQL statement with its includes expanded. The query returns timezone-naive UTC timestamps."""
    return expand_includes(defined_names()[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    return re.sub(
        r"\{\{(\w+)}}", lambda match: f"(\n{load_sql_definition(match[1])})", statement
    )
