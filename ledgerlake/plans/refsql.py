"""Composition of the reference SQL (DuckDB) kept beside the jobs."""

from __future__ import annotations


def over(view: str, view_sql: str, body: str) -> str:
    """``body`` with ``view`` defined as ``view_sql``; a body starting with WITH
    has its CTEs appended after the view."""
    body = body.strip()
    body = (", " + body[5:]) if body.upper().startswith("WITH ") else (" " + body)
    return f"WITH {view} AS ({view_sql}){body}"
