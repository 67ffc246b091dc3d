"""Validation of report parameters before any Spark work starts."""

from __future__ import annotations

import datetime as dt


def parse_date(value, name: str, required: bool = False) -> dt.date | None:
    """An ISO date (``YYYY-MM-DD``) or ``date``; malformed values raise ValueError."""
    if value is None or value == "":
        if required:
            raise ValueError(f"{name} is required")
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    if isinstance(value, str):
        try:
            return dt.date.fromisoformat(value.strip())
        except ValueError as exc:
            raise ValueError(f"{name} is not a date in YYYY-MM-DD form: {value!r}") from exc
    raise ValueError(f"{name} is not a date: {value!r}")


def check_limit(limit, name: str = "limit", allow_none: bool = False) -> int | None:
    """A non-negative integer limit; negatives and non-integers raise ValueError."""
    if limit is None:
        if allow_none:
            return None
        raise ValueError(f"{name} is required")
    if isinstance(limit, bool) or not isinstance(limit, int):
        raise ValueError(f"{name} must be an integer, got {limit!r}")
    if limit < 0:
        raise ValueError(f"{name} must be >= 0, got {limit}")
    return limit
