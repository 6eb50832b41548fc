"""Temporary column names that avoid collisions with input columns."""

from __future__ import annotations

import uuid


def unique_name() -> str:
    """Return a temporary column name that will not collide with existing columns."""
    return f"_{uuid.uuid4().hex}"
