"""DuckDB reference queries for the plans, over views named after the dataset's tables.

The queries favour obvious correctness over speed and are structured differently from the Spark
code, so the two are unlikely to share a bug. A ``{{name}}`` placeholder includes another SQL file.
"""

import re
from importlib.resources import files


def statement(name: str) -> str:
    """Load the query in ``name.sql``, recursively expanding its includes as subqueries."""
    template = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{statement(match[1])})", template
    )
