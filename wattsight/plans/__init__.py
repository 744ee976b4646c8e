"""Jobs composed from the operators; a SQL statement of what a job returns sits beside it."""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def statement(name: str) -> str:
    """Text of ``<name>.sql`` stored beside the jobs: a plain-SQL (DuckDB dialect) statement
    of what the job computes over the raw tables, used to check the Spark plan.

    ``{{other}}`` inside a statement is replaced by the statement ``other``, so a statement
    can start from the layer below it as a sub-query.
    """
    text = (_HERE / f"{name}.sql").read_text()
    text = "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--"))
    return _INCLUDE.sub(lambda m: "(" + statement(m.group(1)) + ")", text).strip().rstrip(";")


def statements() -> dict[str, str]:
    """Every stored statement by name."""
    return {p.stem: statement(p.stem) for p in sorted(_HERE.glob("*.sql"))}
