"""Collision-free names for temporary columns."""

from __future__ import annotations

from collections.abc import Iterable


def unique_column_name(columns: Iterable[str], candidate: str) -> str:
    """Prefix ``candidate`` with underscores until it does not collide with any of ``columns``, ignoring case."""
    existing = {name.lower() for name in columns}
    while candidate.lower() in existing:
        candidate = f"_{candidate}"
    return candidate
