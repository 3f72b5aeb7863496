"""Banding of outcome values, poverty and income.

Cut points are data: each band list is ``[(threshold, label), ...]`` in descending
order, tested with ``>=`` (or ``<`` for income), with a default label for values
below every threshold and for null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Outcome burden bands: value >= 30 very_high, >= 20 high, >= 10 moderate, else low.
BURDEN_CUTS = [(30.0, "very_high"), (20.0, "high"), (10.0, "moderate")]
BURDEN_DEFAULT = "low"
# Poverty bands: poverty_pct >= 20 high_poverty, >= 12 moderate_poverty, else lower_poverty.
POVERTY_CUTS = [(20.0, "high_poverty"), (12.0, "moderate_poverty")]
POVERTY_DEFAULT = "lower_poverty"
# Community income proxy: income < 50000 lower, < 70000 mid, else (and null) higher.
INCOME_CUTS = [(50000.0, "lower_income_proxy"), (70000.0, "mid_income_proxy")]
INCOME_DEFAULT = "higher_income_proxy"

# Bands that count as high burden in the dashboard KPIs.
HIGH_BURDEN_BANDS = ("high", "very_high")


def band_at_least(col: Column | str, cuts: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose threshold the value reaches; ``default`` otherwise or when null."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for threshold, label in cuts:
        expr = (F.when(c >= threshold, label) if expr is None
                else expr.when(c >= threshold, label))
    return F.lit(default) if expr is None else expr.otherwise(default)


def band_below(col: Column | str, cuts: Sequence[tuple[float, str]], default: str) -> Column:
    """First label whose threshold the value is under; ``default`` otherwise or when null."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for threshold, label in cuts:
        expr = (F.when(c < threshold, label) if expr is None
                else expr.when(c < threshold, label))
    return F.lit(default) if expr is None else expr.otherwise(default)


def burden_band(col: Column | str = "data_value") -> Column:
    return band_at_least(col, BURDEN_CUTS, BURDEN_DEFAULT)


def poverty_band(col: Column | str = "poverty_pct") -> Column:
    return band_at_least(col, POVERTY_CUTS, POVERTY_DEFAULT)


def income_band(col: Column | str = "median_household_income") -> Column:
    return band_below(col, INCOME_CUTS, INCOME_DEFAULT)


def is_high_burden(col: Column | str = "health_burden_band") -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isin(*HIGH_BURDEN_BANDS)
