"""Reference SQL for queries over the stored and landed tables, written independently of the
DataFrame code (join first, aggregate after; JSON through DuckDB's own functions) so that
tests can compare the two over the same tables."""

from __future__ import annotations

import re
from importlib import resources


def statement(name: str) -> str:
    """The SQL text computing `name` over views named after the stored tables. `{{other}}` in a file
    stands for the statement of another query."""
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda other: statement(other[1]), text)


def names() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
