"""Reference SQL of the jobs, one file per query, for checking them with DuckDB.

Each file computes, over the raw tables registered as views under their
names, the rows its job returns. ``{{name}}`` inserts the shared common
table expressions of ``_name.sql`` (for example the clean bars table).
"""

from __future__ import annotations

import re
from importlib import resources


def _text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))


def expand(text: str) -> str:
    """Insert the shared fragments named ``{{name}}`` into SQL text."""
    return re.sub(r"\{\{(\w+)\}\}", lambda m: expand(_text("_" + m.group(1)).strip()), text)


def load(name: str) -> str:
    return expand(_text(name))


def all_sql() -> dict[str, str]:
    return {name: load(name) for name in available()}
