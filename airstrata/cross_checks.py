"""Reference DuckDB SQL that tests use to verify each query's results.

Statements are stored in the ``sql`` directory of the query's package. A ``{{name}}`` placeholder
includes the named statement as a subquery.
"""

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Map each statement name to its SQL file path."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_cross_check_sql(name: str) -> str:
    """Load ``<name>.sql`` with all includes expanded."""
    return expand_includes(statement_files()[name].read_text(encoding="utf-8"))


def expand_includes(statement: str) -> str:
    """Replace every ``{{name}}`` with the named statement in parentheses."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"({load_cross_check_sql(match[1])})", statement
    )
