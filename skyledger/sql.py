"""Load the DuckDB reference SQL that the tests use to verify query results.

Each statement is stored in the ``sql`` directory of its query's package. A ``{{name}}``
placeholder expands to the shared subquery ``operators/sql/name.sql``.
"""

import re
from importlib.resources import files


def load_statement(package: str, name: str) -> str:
    """Read ``<package>/sql/<name>.sql`` and expand its shared subquery placeholders."""
    template = (files(f"skyledger.{package}") / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: load_statement("operators", match[1]), template
    )
