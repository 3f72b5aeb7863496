"""Dashboard jobs: each runs one mart query over the stored Gold table, which is built first only
if the landed tables have changed. ``dashboard_refresh`` stores the results of six of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators import gold as gold_ops
from strata.operators import marts
from strata.plans.common import gold_of, lakehouse

# The datasets that dashboards read, by the name of their table.
DATASETS = {
    "kpi_by_measure": marts.kpi_by_measure,
    "kpi_high_burden": marts.kpi_high_burden,
    "top_n_by_measure": marts.top_n_by_measure,
    "association_points": marts.association_points,
    "band_matrix_by_measure": marts.band_matrix_by_measure,
    "income_outcomes_by_measure": marts.income_outcomes_by_measure,
}


def kpi_tile(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.kpi_tile(gold_of(spark, base_dir))


def kpi_by_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.kpi_by_measure(gold_of(spark, base_dir))


def kpi_high_burden(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.kpi_high_burden(gold_of(spark, base_dir))


def band_matrix_by_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.band_matrix_by_measure(gold_of(spark, base_dir))


def band_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.band_matrix(gold_of(spark, base_dir))


def income_outcomes_by_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.income_outcomes_by_measure(gold_of(spark, base_dir))


def income_outcomes_pooled(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.income_outcomes_pooled(gold_of(spark, base_dir))


def measure_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.measure_coverage(gold_of(spark, base_dir))


def coverage_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.coverage_approx(gold_of(spark, base_dir))


def null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.null_profile(gold_of(spark, base_dir))


def spot_check(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.spot_check(gold_of(spark, base_dir))


def gold_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return gold_ops.gold_profile(gold_of(spark, base_dir))


def top_n_by_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.top_n_by_measure(gold_of(spark, base_dir))


def top_n_counties(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.top_n_counties(gold_of(spark, base_dir))


def association_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.association_points(gold_of(spark, base_dir))


def association_points_measure(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.association_points(gold_of(spark, base_dir), measure=marts.DEFAULT_MEASURE)


def association_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.association_heatmap(gold_of(spark, base_dir))


def factor_association(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.factor_association(gold_of(spark, base_dir))


def regional_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    return marts.regional_comparison(gold_of(spark, base_dir))


def dashboard_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the six dashboard datasets as tables, all from one version of stored Gold.

    Returns how many rows each dataset holds for each measure of Gold. Earlier datasets are
    replaced; on unchanged landed tables no Gold is built."""
    gold, lake = gold_of(spark, base_dir), lakehouse(spark, base_dir)
    written = [lake.write_version(mart(gold), f"dashboard_{name}").select(F.lit(name).alias("dataset"), "measure_id")
               for name, mart in DATASETS.items()]
    names = F.explode(F.array(*map(F.lit, DATASETS))).alias("dataset")
    measures = gold.select("measure_id").distinct().select(names, "measure_id")
    counts = reduce(DataFrame.unionByName, written).groupBy("dataset", "measure_id").agg(F.count(F.lit(1)).alias("row_count"))
    return (measures.join(counts, ["dataset", "measure_id"], "left")
            .select("dataset", "measure_id", F.coalesce("row_count", F.lit(0)).alias("row_count")))
