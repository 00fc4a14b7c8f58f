"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal


def norm(value):
    """Comparable form of a result value (timestamps as naive UTC, NaN as None)."""
    if value is None:
        return None
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        value = value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, Decimal):
        return str(value)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return str(value)


def rows_of(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def as_bag(rows) -> list:
    return sorted(rows, key=repr)
