"""County dimension, key checks and the current-state outcome table.

Every query here is a grouping on a key with aggregates that combine map-side
(counts, min/max of structs, sketches of distinct values), so a key that holds a
large share of the rows never has to fit in one task.
"""

from __future__ import annotations

from functools import reduce

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.keys import is_proper_key, normalize_key
from strata.operators.conform import SILVER_OUTCOME_COLUMNS

OUTCOME_KEY = ["county_fips", "measure_id", "year"]


def county_dimension(outcomes: DataFrame) -> DataFrame:
    """One row per county: the least (state_abbr, state_name, county_name) triple in
    code-point order, field by field with nulls last, and the number of distinct
    triples seen."""
    # min() over a struct compares field by field with nulls first, so each field is
    # wrapped as (is_null, value) to sort nulls last.
    def last_nulls(c: str):
        return F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v"))
    triple = F.struct(last_nulls("state_abbr").alias("a"), last_nulls("state_name").alias("b"),
                      last_nulls("county_name").alias("c"))
    # A struct is never null itself, so triples with null fields count as variants too
    # (a multi-column distinct count would skip them).
    plain = F.struct("state_abbr", "state_name", "county_name")
    agg = outcomes.groupBy("county_fips").agg(
        F.min(triple).alias("t"),
        F.countDistinct(plain).cast("bigint").alias("name_variants"))
    return agg.select(
        "county_fips",
        F.col("t.a.v").alias("state_abbr"),
        F.col("t.b.v").alias("state_name"),
        F.col("t.c.v").alias("county_name"),
        "name_variants")


def duplicate_keys(outcomes: DataFrame, keys: Sequence[str] = OUTCOME_KEY) -> DataFrame:
    """Keys that occur on more than one row, with the row count and the number of
    distinct non-null values among them (1 means exact repeats)."""
    return (outcomes.groupBy(*keys)
            .agg(F.count(F.lit(1)).cast("bigint").alias("row_count"),
                 F.countDistinct("data_value").cast("bigint").alias("distinct_values"))
            .where(F.col("row_count") > 1))


def orphan_keys(outcomes: DataFrame, indicators: DataFrame) -> DataFrame:
    """Counties in the outcomes with no indicator row (the rows the Gold join drops),
    with their outcome rows and distinct measures."""
    per_county = outcomes.groupBy("county_fips").agg(
        F.count(F.lit(1)).cast("bigint").alias("outcome_rows"),
        F.countDistinct("measure_id").cast("bigint").alias("measures"))
    present = indicators.select("county_fips").where(F.col("county_fips").isNotNull())
    return per_county.join(present, "county_fips", "left_anti")


def indicator_duplicate_counties(indicators: DataFrame) -> DataFrame:
    """Counties with more than one indicator row: row count, sorted distinct survey
    years and distinct non-null poverty values."""
    return (indicators.groupBy("county_fips")
            .agg(F.count(F.lit(1)).cast("bigint").alias("indicator_rows"),
                 F.array_sort(F.collect_set("acs_year")).alias("acs_years"),
                 F.countDistinct("poverty_pct").cast("bigint").alias("distinct_poverty"))
            .where(F.col("indicator_rows") > 1))


def indicator_latest_year(indicators: DataFrame,
                          columns: Sequence[str] | None = None) -> DataFrame:
    """One indicator row per county: the row of its latest survey year.

    Several rows of that year (retried requests) resolve to the greatest row in column
    order, so the result does not depend on input order. A Gold join against this
    table keeps one row per outcome row. Computed as a ``max`` over a struct, which
    combines map-side.
    """
    cols = list(columns or indicators.columns)
    others = [c for c in cols if c not in ("county_fips", "acs_year")]
    best = F.max(F.struct(F.col("acs_year").alias("_y"),
                          *[F.col(c).alias(f"_{i}") for i, c in enumerate(others)]))
    agg = (indicators.where(F.col("county_fips").isNotNull())
           .groupBy("county_fips").agg(best.alias("_b")))
    return agg.select(*[
        F.col("county_fips") if c == "county_fips"
        else F.col("_b._y").alias(c) if c == "acs_year"
        else F.col(f"_b._{others.index(c)}").alias(c)
        for c in cols])


def gold_join_loss(outcomes: DataFrame, indicators: DataFrame, gold: DataFrame) -> DataFrame:
    """Per measure: Silver rows, rows lost to counties without indicators, Gold rows
    and rows added because a county has several indicator rows.

    Indicator counties are reduced to distinct keys before the join, so the join
    neither multiplies outcome rows nor moves indicator payloads.
    """
    counties = indicators.select("county_fips").where(F.col("county_fips").isNotNull()).distinct()
    matched = outcomes.join(counties.withColumn("_m", F.lit(True)), "county_fips", "left")
    silver = matched.groupBy("measure_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("silver_rows"),
        F.count_if(F.col("_m").isNull()).cast("bigint").alias("unmatched_rows"))
    g = gold.groupBy("measure_id").agg(F.count(F.lit(1)).cast("bigint").alias("gold_rows"))
    out = silver.join(g, silver["measure_id"].eqNullSafe(g["measure_id"]), "left").select(
        silver["measure_id"], "silver_rows", "unmatched_rows",
        F.coalesce(g["gold_rows"], F.lit(0)).cast("bigint").alias("gold_rows"))
    return out.withColumn(
        "extra_rows",
        (F.col("gold_rows") - (F.col("silver_rows") - F.col("unmatched_rows"))).cast("bigint"))


def latest_per_key(rows: DataFrame, keys: Sequence[str] = OUTCOME_KEY,
                   order_col: str = "ingestion_ts",
                   columns: Sequence[str] = SILVER_OUTCOME_COLUMNS) -> DataFrame:
    """One row per key: the row with the greatest ``order_col`` (a null key value is
    its own key). Ties keep the greatest row in column order, so the result does not
    depend on input order or partitioning.

    A ``max`` over a struct is a map-side combinable aggregate: a key with many rows
    is reduced in every partition before the shuffle.
    """
    others = [c for c in columns if c != order_col]
    best = F.max(F.struct(F.col(order_col).alias("_o"),
                          *[F.col(c).alias(f"_{i}") for i, c in enumerate(others)]))
    agg = rows.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(best.alias("_b"))
    return agg.select(*[
        F.col("_b._o").alias(c) if c == order_col else F.col(f"_b._{others.index(c)}").alias(c)
        for c in columns])


def merge_latest(current: DataFrame | None, batch: DataFrame,
                 keys: Sequence[str] = OUTCOME_KEY, order_col: str = "ingestion_ts",
                 columns: Sequence[str] = SILVER_OUTCOME_COLUMNS) -> DataFrame:
    """Upsert ``batch`` into the current-state rows: new keys are inserted and a key's
    row is replaced when the incoming ``order_col`` is later. Merging the same batch
    twice, or batches in another order or size, gives the same table."""
    incoming = batch.select(*columns)
    merged = incoming if current is None else current.select(*columns).unionByName(incoming)
    return latest_per_key(merged, keys, order_col, columns)


def freshness(rows: DataFrame, as_of: datetime, max_age: timedelta,
              source_col: str = "source_system", ts_col: str = "ingestion_ts") -> DataFrame:
    """Latest load time and row count per source, and whether it is older than
    ``max_age`` at ``as_of``."""
    age_limit = F.lit(as_of).cast("timestamp") - F.expr(
        f"INTERVAL {int(max_age.total_seconds() * 1_000_000)} MICROSECONDS")
    agg = rows.groupBy(source_col).agg(
        F.max(ts_col).alias("latest_ingestion_ts"),
        F.count(F.lit(1)).cast("bigint").alias("rows"))
    return agg.select(
        F.col(source_col).alias("source_system"), "latest_ingestion_ts", "rows",
        (F.col("latest_ingestion_ts") < age_limit).alias("is_stale"))


def measure_year_trend(outcomes: DataFrame) -> DataFrame:
    """Per county, measure and data year: the latest restated value, that of the year before
    (null if there is none) and the change between them in percentage points.

    The latest load of a year counts, and of different values in one load the greatest.
    Rows reduce to one per year before the window, which then spans a measure's years.
    """
    value = F.max(F.struct("ingestion_ts", "data_value"))["data_value"]
    yearly = (outcomes.where(F.col("year").isNotNull())
              .groupBy("county_fips", "measure_id", "year").agg(value.alias("data_value")))
    years = Window.partitionBy("county_fips", "measure_id").orderBy("year")
    follows = F.lag("year").over(years) == F.col("year") - 1
    return (yearly.withColumn("prev_data_value", F.when(follows, F.lag("data_value").over(years)))
            .withColumn("change", F.col("data_value") - F.col("prev_data_value")))


def outcome_value_history(outcomes: DataFrame) -> DataFrame:
    """The values that each county, measure and data year has had, and when each held.

    A load is the rows of a key with one ingestion time, its value their greatest. A version
    begins with the first load and with each one whose value differs from the load before
    it, and lasts until the next version begins. Loads are reduced before the windows, which
    then span the loads of one key.
    """
    loads = outcomes.groupBy(*OUTCOME_KEY, "ingestion_ts").agg(F.max("data_value").alias("data_value"))
    in_time = Window.partitionBy(*OUTCOME_KEY).orderBy("ingestion_ts")
    before = F.lag("data_value").over(in_time)
    begins = loads.withColumn("_begins", before.isNull() | (before != F.col("data_value"))).where("_begins")
    valid_to = F.lead("ingestion_ts").over(in_time)
    return begins.select(
        "county_fips", "measure_id", "year", F.row_number().over(in_time).alias("version"), "data_value",
        F.col("ingestion_ts").alias("valid_from"), valid_to.alias("valid_to"), valid_to.isNull().alias("is_current"))


def county_key_audit(bronze: DataFrame) -> DataFrame:
    """Per county: how many Bronze rows reached it with a key of five digits, with a shorter
    one that was padded, or with a malformed one that may belong elsewhere, and the distinct
    malformed keys."""
    key = F.trim(F.col("LocationID").cast("string"))
    proper = is_proper_key("LocationID", 5)
    exact = proper & (F.length(key) == 5)
    return bronze.groupBy(normalize_key("LocationID", 5).alias("county_fips")).agg(
        F.count_if(exact).alias("exact_rows"),
        F.count_if(proper & ~exact).alias("padded_rows"),
        F.count_if(~proper).alias("malformed_rows"),
        F.sort_array(F.collect_set(F.when(~proper, key))).alias("malformed_keys"))


def _places(bronze: DataFrame) -> DataFrame:
    """Bronze rows with their landed key and the state and county they name, in lower case."""
    named = lambda c: F.nullif(F.lower(F.trim(c)), F.lit(""))
    return bronze.withColumns({"location_id": F.trim(F.col("LocationID").cast("string")),
                               "state_abbr": named("StateAbbr"), "county_name": named("LocationName")})


def county_key_repair(bronze: DataFrame, max_distance: int = 2) -> DataFrame:
    """The county of outcome rows whose key was lost or damaged, by the state and county they name.

    One row per malformed key, state and name. Known counties are those of rows with proper
    keys, under each name found there. Names are compared within their state only; a county is
    near if at most ``max_distance`` letters differ. ``candidates`` are the nearest ones, and
    ``county_fips`` is set if there is just one."""
    rows = _places(bronze)
    proper = is_proper_key("LocationID", 5)
    asked = rows.where(~proper).groupBy("location_id", "state_abbr", "county_name").agg(
        F.count(F.lit(1)).alias("record_count"))
    known = rows.where(proper).select(
        F.col("state_abbr").alias("_state"), F.col("county_name").alias("_known"),
        normalize_key("LocationID", 5).alias("_county")).distinct()
    apart = F.levenshtein("county_name", "_known", max_distance)
    near = (asked.select("state_abbr", "county_name").distinct()
            .join(known, (F.col("state_abbr") == F.col("_state"))
                  & (F.abs(F.length("county_name") - F.length("_known")) <= max_distance) & (apart >= 0))
            .groupBy("state_abbr", "county_name", apart.alias("distance"))
            .agg(F.sort_array(F.collect_set("_county")).alias("candidates"))
            .groupBy("state_abbr", "county_name")
            .agg(F.min(F.struct("distance", "candidates")).alias("nearest")))
    only = F.when(F.size("nearest.candidates") == 1, F.get("nearest.candidates", F.lit(0)))
    return asked.join(near, ["state_abbr", "county_name"], "left").select(
        "location_id", "state_abbr", "county_name", "record_count", only.alias("county_fips"),
        F.col("nearest.distance").alias("distance"),
        F.coalesce("nearest.candidates", F.array().cast("array<string>")).alias("candidates"))


def with_repaired_keys(bronze: DataFrame, repairs: DataFrame) -> DataFrame:
    """The Bronze rows with a malformed key for which ``repairs`` name one county, with its key."""
    keys = ("location_id", "state_abbr", "county_name")
    found = repairs.where("county_fips is not null").select(*[F.col(c).alias(f"_{c}") for c in keys], "county_fips")
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys))
    return (_places(bronze.where(~is_proper_key("LocationID", 5))).join(found, same)
            .withColumn("LocationID", F.col("county_fips")).select(*bronze.columns))
