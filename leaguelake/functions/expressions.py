"""Column expressions shared by the marts, reports and dashboards.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import FINISHED, POINTS_DRAW, POINTS_WIN

_MICROS_PER_DAY = 86_400_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finished(status: str | Column = "status") -> Column:
    """True only for the exact status FINISHED; case and blanks count.

    A null status gives null, which filters and CASE WHEN treat as false; keeping the plain
    equality lets Parquet scans push the filter down and skip row groups.
    """
    return col(status) == F.lit(FINISHED)


def season_label(start_date: str | Column, end_date: str | Column) -> Column:
    """Four-digit start year, '/', last two digits of the end year: 2025/26, 1999/00, 2026/26."""
    start_year = F.lpad(F.year(col(start_date)).cast("string"), 4, "0")
    end_year = F.lpad(F.year(col(end_date)).cast("string"), 4, "0")
    return F.concat(start_year, F.lit("/"), F.substring(end_year, -2, 2))


def utc_day(ts: str | Column) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor division of longs for b > 0 (no floating-point rounding)."""
    return F.call_function("div", a - F.pmod(a, b), b)


def rounded_ratio(numerator: str | Column, denominator: str | Column, scale: int = 1) -> Column:
    """scale * numerator / denominator, rounded half away from zero to two places.

    Computed in exact integer arithmetic and returned as decimal(18,2); null when the
    denominator is zero or either side is null. Doubles would round 23/160*100 to 14.37.
    """
    n = col(numerator).cast("long")
    d = col(denominator).cast("long")
    d_abs = F.abs(d)
    magnitude = _floor_div(F.abs(n) * F.lit(200 * scale) + d_abs, d_abs * F.lit(2))
    negative = (n < 0) != (d < 0)
    hundredths = F.when(negative, -magnitude).otherwise(magnitude)
    value = (hundredths.cast("decimal(18,0)") * F.lit(Decimal("0.01"))).cast("decimal(18,2)")
    return F.when(d != 0, value)


def match_result(winner: str | Column = "winner") -> Column:
    """HOME_WIN, AWAY_WIN or DRAW from the stored winner; null for any other value."""
    w = col(winner)
    return (
        F.when(w == "HOME_TEAM", F.lit("HOME_WIN"))
        .when(w == "AWAY_TEAM", F.lit("AWAY_WIN"))
        .when(w == "DRAW", F.lit("DRAW"))
    )


def side_points(winner: str | Column, side_wins: str) -> Column:
    """League points of one side: 3 for its win, 1 for a draw, otherwise 0."""
    w = col(winner)
    return (
        F.when(w == side_wins, F.lit(POINTS_WIN))
        .when(w == "DRAW", F.lit(POINTS_DRAW))
        .otherwise(F.lit(0))
    )


def both_present(a: str | Column, b: str | Column) -> Column:
    return col(a).isNotNull() & col(b).isNotNull()
