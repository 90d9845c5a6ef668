"""DuckDB SQL that states what each checkable job returns.

Each ``sql/NAME.sql`` file computes the result of the job ``NAME`` over the raw
tables registered as views under their table names. Shared steps (the clean
listings, the train/test split, the category codes...) live in ``sql/_NAME.sql``
files and are prepended as common table expressions when a query mentions them.
The tests compare every job with its SQL.
"""

from __future__ import annotations

import os
import re
from functools import cache

SQL_DIR = os.path.join(os.path.dirname(__file__), "sql")

# Shared steps, in dependency order: a step may use the ones before it.
SHARED_STEPS = [
    "parsed_adverts",
    "latest_parsed",
    "clean_listings",
    "listing_split",
    "category_codes",
    "valuation_requests_once",
    "recommendation_requests_once",
    "dashboard_kept",
]


@cache
def _read(name: str) -> str:
    with open(os.path.join(SQL_DIR, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def _mentions(text: str, name: str) -> bool:
    return re.search(rf"\b{name}\b", text) is not None


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(SQL_DIR)
                  if f.endswith(".sql") and not f.startswith("_"))


def check_sql(name: str) -> str:
    """The complete DuckDB query for job ``name`` with its shared steps inlined."""
    body = _read(name)
    needed: list[str] = []
    pending = body
    # Pull in every shared step mentioned, then the steps those mention.
    for step in reversed(SHARED_STEPS):
        if _mentions(pending, step):
            needed.append(step)
            pending += "\n" + _read(f"_{step}")
    steps = [s for s in SHARED_STEPS if s in needed]
    if not steps:
        return body
    ctes = ",\n".join(f"{s} AS (\n{_read('_' + s)}\n)" for s in steps)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{stripped}"


def all_check_sql() -> dict[str, str]:
    return {name: check_sql(name) for name in available()}
