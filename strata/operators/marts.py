"""Dashboard queries over the Gold fact.

All of them group by a handful of low-cardinality keys (measure, band, state).
A measure can hold a large share of all rows, so every aggregate here is one that
Spark computes partially on the map side (sums, counts, min/max) before the shuffle;
distinct county counts are planned as a first aggregation on ``(keys, county_fips)``,
which spreads a hot measure over many tasks. Top-n per measure uses a ranking window
with a row limit, which Spark applies per partition before the shuffle
(``WindowGroupLimit``), so only n rows per measure and partition move.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.bands import income_band, is_high_burden

DEFAULT_MEASURE = "DIABETES"
# Measures the pooled income view and the spot check cover by default.
POOLED_MEASURES = ("DIABETES", "OBESITY", "BPHIGH")


def _of_measure(gold: DataFrame, measure: str) -> DataFrame:
    return gold.where(F.col("measure_id") == F.lit(measure))


def _kpi_aggs():
    high = is_high_burden("health_burden_band")
    return [
        F.avg("data_value").alias("avg_outcome_value"),
        F.avg("poverty_pct").alias("avg_poverty_pct"),
        F.avg("median_household_income").alias("avg_median_household_income"),
        F.countDistinct(F.when(high, F.col("county_fips"))).cast("bigint")
        .alias("high_burden_counties"),
    ]


def kpi_tile(gold: DataFrame, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Averages of value, poverty and income over the measure's rows, and the number
    of distinct high-burden counties. Always one row (null averages and 0 when the
    measure has no rows)."""
    return _of_measure(gold, measure).agg(*_kpi_aggs())


def kpi_by_measure(gold: DataFrame) -> DataFrame:
    """The KPI tile for every measure."""
    return gold.groupBy("measure_id").agg(*_kpi_aggs())


def kpi_high_burden(gold: DataFrame) -> DataFrame:
    """Per measure: outcome average over all rows; poverty (as a fraction) and income
    averaged over its high-burden rows only; distinct high-burden counties."""
    high = is_high_burden("health_burden_band")
    return gold.groupBy("measure_id").agg(
        F.avg("data_value").alias("avg_outcome_value"),
        (F.avg(F.when(high, F.col("poverty_pct"))) / 100.0)
        .alias("avg_poverty_pct_high_burden"),
        F.avg(F.when(high, F.col("median_household_income")))
        .alias("avg_median_income_high_burden"),
        F.countDistinct(F.when(high, F.col("county_fips"))).cast("bigint")
        .alias("high_burden_counties"),
    )


def band_matrix_by_measure(gold: DataFrame) -> DataFrame:
    """Distinct counties per measure, poverty band and burden band cell."""
    keys = ["measure_id", "poverty_band", "health_burden_band"]
    return (gold.groupBy(*keys)
            .agg(F.countDistinct("county_fips").cast("bigint").alias("county_count"))
            .orderBy(*keys))


def band_matrix(gold: DataFrame, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """The band matrix of one measure, without the measure column."""
    keys = ["poverty_band", "health_burden_band"]
    return (_of_measure(gold, measure).groupBy(*keys)
            .agg(F.countDistinct("county_fips").cast("bigint").alias("county_count"))
            .orderBy(*keys))


def income_outcomes_by_measure(gold: DataFrame) -> DataFrame:
    """Average outcome and row count per measure and community income band."""
    keys = ["measure_id", "community_income_proxy"]
    return (gold.withColumn("community_income_proxy", income_band("median_household_income"))
            .groupBy(*keys)
            .agg(F.avg("data_value").alias("avg_outcome_value"),
                 F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .orderBy(*keys))


def income_outcomes_pooled(gold: DataFrame,
                           measures: Sequence[str] = POOLED_MEASURES) -> DataFrame:
    """Average outcome and row count per income band over the listed measures' rows
    pooled together (a measure with more rows weighs more)."""
    return (gold.where(F.col("measure_id").isin(*measures))
            .withColumn("community_income_proxy", income_band("median_household_income"))
            .groupBy("community_income_proxy")
            .agg(F.avg("data_value").alias("avg_outcome_value"),
                 F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .orderBy("community_income_proxy"))


def measure_coverage(gold: DataFrame, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Rows and distinct counties of one measure (0 and 0 when it is absent)."""
    return _of_measure(gold, measure).agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.countDistinct("county_fips").cast("bigint").alias("distinct_counties"))


def coverage_approx(gold: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct counties per measure.

    ``rsd`` is the relative standard deviation of the estimate; at 0.01 an error above
    5% is a five-sigma event. The sketch is merged map-side, so no county list moves.
    """
    return gold.groupBy("measure_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.approx_count_distinct("county_fips", rsd).cast("bigint").alias("approx_counties"))


def null_profile(gold: DataFrame, measure: str = DEFAULT_MEASURE) -> DataFrame:
    """Null counts of value, poverty and county key among the measure's rows.

    Written as sums, so a measure with no rows gives nulls rather than zeros.
    """
    def nulls(c: str):
        return F.sum(F.when(F.col(c).isNull(), 1).otherwise(0)).cast("bigint")
    return _of_measure(gold, measure).agg(
        nulls("data_value").alias("null_data_value_rows"),
        nulls("poverty_pct").alias("null_poverty_rows"),
        nulls("county_fips").alias("null_county_fips_rows"))


def spot_check(gold: DataFrame, measures: Sequence[str] = POOLED_MEASURES) -> DataFrame:
    """Averages of value and poverty rounded to 4 places for the listed measures.

    Averages are computed in decimal so that a mean that lands exactly on a rounding
    tie rounds half away from zero rather than by binary representation error.
    """
    def avg4(c: str):
        exact = F.avg(F.col(c).cast("decimal(38,10)"))
        return F.round(exact, 4).cast("double")
    return (gold.where(F.col("measure_id").isin(*measures))
            .groupBy("measure_id")
            .agg(avg4("data_value").alias("avg_data_value"),
                 avg4("poverty_pct").alias("avg_poverty_pct"))
            .orderBy("measure_id"))


def _ranked_by_measure(gold: DataFrame, n: int) -> DataFrame:
    order = [F.col("data_value").desc(), F.col("state_abbr").asc(),
             F.col("county_name").asc(), F.col("county_fips").asc()]
    w = Window.partitionBy("measure_id").orderBy(*order)
    return gold.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)


def top_n_by_measure(gold: DataFrame, n: int = 10) -> DataFrame:
    """The n highest-valued rows of every measure (ties broken by state, county name
    and county key), with their 1-based rank."""
    return (_ranked_by_measure(gold, n)
            .select("measure_id", F.col("rn").cast("int").alias("rn"),
                    "state_abbr", "county_name", "data_value")
            .orderBy("measure_id", "rn"))


def top_n_counties(gold: DataFrame, measure: str = DEFAULT_MEASURE, n: int = 10) -> DataFrame:
    """The n highest-valued rows of one measure.

    The same ranking as ``top_n_by_measure`` after the measure filter: each partition
    keeps its best n rows before the shuffle, so the one ranked group receives at most
    n rows per partition.
    """
    return (_ranked_by_measure(_of_measure(gold, measure), n)
            .select(F.col("rn").cast("int").alias("rn"), "state_abbr", "county_name", "data_value")
            .orderBy("rn"))


def association_points(gold: DataFrame, measure: str | None = None) -> DataFrame:
    """Scatter points of poverty against value: every Gold row, or one measure's rows
    without the measure column."""
    cols = ["county_fips", "state_abbr", "county_name", "poverty_pct", "data_value"]
    if measure is None:
        return gold.select("measure_id", *cols)
    return _of_measure(gold, measure).select(*cols)


def association_heatmap(gold: DataFrame, x_width: float = 5.0, y_width: float = 5.0) -> DataFrame:
    """Row counts per measure on a grid of poverty bins by value bins."""
    px = (F.floor(F.col("poverty_pct") / x_width) * x_width).cast("double")
    vy = (F.floor(F.col("data_value") / y_width) * y_width).cast("double")
    return (gold.select("measure_id", px.alias("poverty_bin"), vy.alias("value_bin"))
            .groupBy("measure_id", "poverty_bin", "value_bin")
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count")))


def factor_association(gold: DataFrame) -> DataFrame:
    """Per measure, Pearson correlation of value with poverty and with income.

    Computed from the sample covariance and standard deviations of the pairs where
    both values are present (aggregates that merge map-side); a correlation is null
    with fewer than 2 pairs or a side of zero variance.
    """
    def pair_sums(x: str, y: str, tag: str):
        both = F.col(x).isNotNull() & F.col(y).isNotNull()
        xv = F.when(both, F.col(x))
        yv = F.when(both, F.col(y))
        return [
            F.count_if(both).alias(f"n_{tag}"),
            F.covar_samp(xv, yv).alias(f"cov_{tag}"),
            F.stddev_samp(xv).alias(f"sx_{tag}"),
            F.stddev_samp(yv).alias(f"sy_{tag}"),
        ]

    def corr(tag: str):
        denom = F.col(f"sx_{tag}") * F.col(f"sy_{tag}")
        return (F.when((F.col(f"n_{tag}") >= 2) & (denom > 0),
                       F.col(f"cov_{tag}") / denom)).cast("double")

    sums = gold.groupBy("measure_id").agg(
        *pair_sums("data_value", "poverty_pct", "p"),
        *pair_sums("data_value", "median_household_income", "i"))
    return sums.select(
        "measure_id",
        F.col("n_p").cast("bigint").alias("n_rows"),
        corr("p").alias("corr_poverty"),
        corr("i").alias("corr_income"))


def regional_comparison(gold: DataFrame, states: Sequence[str] | None = None,
                        measures: Sequence[str] = POOLED_MEASURES) -> DataFrame:
    """Outcomes by measure, state and community income band for selected measures."""
    rows = gold.where(F.col("measure_id").isin(*measures))
    if states is not None:
        rows = rows.where(F.col("state_abbr").isin(*states))
    return (rows.withColumn("community_income_proxy", income_band("median_household_income"))
            .groupBy("measure_id", "state_abbr", "community_income_proxy")
            .agg(F.avg("data_value").alias("avg_outcome_value"),
                 F.avg("poverty_pct").alias("avg_poverty_pct"),
                 F.count(F.lit(1)).cast("bigint").alias("row_count"),
                 F.countDistinct("county_fips").cast("bigint").alias("counties")))
