"""Row quality rules, quarantine, run metrics and gates.

A rule set is an ordered list of ``(name, Column)`` pairs; each column is true when
the row breaks the rule. Flags are coalesced to false, so a rule whose test is
undefined on null input does not hold, and every row lands in exactly one of the
clean and quarantine outputs. Gates return a report DataFrame; ``enforce`` raises.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.conform import LINEAGE_COLUMNS

Rule = tuple[str, Column]

ANY_FAILURE = "dq_any_failure"


def outcome_rules() -> list[Rule]:
    """The five Silver outcome rules, in reporting order."""
    v = F.col("data_value")
    return [
        ("invalid_county_fips",
         F.col("county_fips").isNull() | (F.length("county_fips") != 5)),
        ("null_data_value", v.isNull()),
        ("data_value_out_of_range_0_100", (v < 0) | (v > 100) | F.isnan(v)),
        ("null_measure_id", F.col("measure_id").isNull() | (F.col("measure_id") == "")),
        ("null_ingestion_ts", F.col("ingestion_ts").isNull()),
    ]


def indicator_rules() -> list[Rule]:
    """The six Silver indicator rules, in reporting order."""
    p = F.col("poverty_pct")
    i = F.col("median_household_income")
    return [
        ("invalid_county_fips",
         F.col("county_fips").isNull() | (F.length("county_fips") != 5)),
        ("null_poverty_pct", p.isNull()),
        ("poverty_pct_out_of_range_0_100", (p < 0) | (p > 100) | F.isnan(p)),
        ("null_median_household_income", i.isNull()),
        ("median_household_income_negative", i < 0),
        ("null_ingestion_ts", F.col("ingestion_ts").isNull()),
    ]


def flag_column(name: str) -> str:
    return f"dq_{name}"


def flag_rows(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one boolean ``dq_<rule>`` column per rule and their OR, ``dq_any_failure``."""
    flags = {flag_column(n): F.coalesce(c, F.lit(False)) for n, c in rules}
    flagged = df.withColumns(flags)
    any_failure = F.lit(False)
    for name in flags:
        any_failure = any_failure | F.col(name)
    return flagged.withColumn(ANY_FAILURE, any_failure)


def failed_rules(rules: Sequence[Rule]) -> Column:
    """Names of the rules a flagged row breaks, joined by ';' in rule order."""
    return F.concat_ws(";", *[F.when(F.col(flag_column(n)), F.lit(n)) for n, _ in rules])


def clean_rows(flagged: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that break no rule, with the base columns only."""
    return flagged.where(~F.col(ANY_FAILURE)).select(*columns)


def quarantine_rows(flagged: DataFrame, columns: Sequence[str], rules: Sequence[Rule],
                    run_ts: datetime) -> DataFrame:
    """Rows that break a rule, with ``dq_failed_rules`` and the run time ``dq_run_ts``."""
    return flagged.where(F.col(ANY_FAILURE)).select(
        *columns,
        failed_rules(rules).alias("dq_failed_rules"),
        F.lit(run_ts).cast("timestamp").alias("dq_run_ts"),
    )


def run_metrics(flagged_by_dataset: dict[str, DataFrame], run_ts: datetime,
                layer: str = "silver") -> DataFrame:
    """One metrics row per dataset: total, clean and quarantined counts, pass rate and
    status (FAIL when empty, WARN when anything is quarantined, else PASS).

    Each dataset is one global aggregate, which yields a row even for empty input.
    """
    rows = []
    for dataset, flagged in flagged_by_dataset.items():
        rows.append(flagged.agg(
            F.count(F.lit(1)).alias("rows_total"),
            F.count_if(~F.col(ANY_FAILURE)).alias("rows_clean"),
            F.count_if(F.col(ANY_FAILURE)).alias("rows_quarantine"),
        ).select(
            F.lit(layer).alias("layer"),
            F.lit(dataset).alias("dataset"),
            "rows_total", "rows_clean", "rows_quarantine",
        ))
    out = rows[0]
    for more in rows[1:]:
        out = out.unionByName(more)
    total = F.col("rows_total")
    return out.select(
        "layer", "dataset",
        total.cast("bigint").alias("rows_total"),
        F.col("rows_clean").cast("bigint").alias("rows_clean"),
        F.col("rows_quarantine").cast("bigint").alias("rows_quarantine"),
        F.when(total == 0, F.lit(0.0))
        .otherwise(F.col("rows_clean") / total).cast("double").alias("pass_rate"),
        F.when(total == 0, "FAIL").when(F.col("rows_quarantine") > 0, "WARN")
        .otherwise("PASS").alias("status"),
        F.lit(run_ts).cast("timestamp").alias("run_ts"),
    )


def rule_counts(quarantine_by_dataset: dict[str, DataFrame]) -> DataFrame:
    """Per dataset and rule: quarantined rows that broke it, and those where it was
    the only broken rule."""
    parts = []
    for dataset, q in quarantine_by_dataset.items():
        rules = F.split(F.col("dq_failed_rules"), ";")
        parts.append(q.select(
            F.lit(dataset).alias("dataset"),
            F.explode(F.array_distinct(rules)).alias("rule"),
            (F.size(rules) == 1).alias("only"),
        ))
    exploded = parts[0]
    for more in parts[1:]:
        exploded = exploded.unionByName(more)
    return exploded.groupBy("dataset", "rule").agg(
        F.count(F.lit(1)).alias("failed_rows"),
        F.count_if("only").alias("only_rule_rows"),
    )


# ---------------------------------------------------------------------------
# Gates


class GateFailure(RuntimeError):
    """Raised by ``enforce`` when a gate report lists a failure."""


def enforce(report: DataFrame, passed: Column, what: str) -> None:
    """Raise ``GateFailure`` when any report row does not pass."""
    failing = report.where(~F.coalesce(passed, F.lit(False)))
    if not failing.isEmpty():
        shown = [r.asDict() for r in failing.limit(20).collect()]
        raise GateFailure(f"{what} failed: {failing.count()} rows, of which {len(shown)} follow: {shown}")


def bronze_gate(spark: SparkSession, tables: dict[str, DataFrame | None]) -> DataFrame:
    """Check each Bronze table: exists, has rows, has the three lineage columns and no
    null lineage value. One report row per table; ``first_failure`` names the first
    check that fails, in that order.

    ``tables`` maps a table name to its DataFrame, or to None when it does not exist.
    Each present table is checked with one aggregate over its rows.
    """
    reports = []
    for name, df in tables.items():
        if df is None:
            reports.append(spark.createDataFrame(
                [(name, False, None, ";".join(LINEAGE_COLUMNS), None)],
                "table_name string, table_exists boolean, row_count bigint, "
                "missing_lineage_columns string, null_lineage_rows bigint"))
            continue
        present = [c for c in LINEAGE_COLUMNS if c in df.columns]
        missing = ";".join(c for c in LINEAGE_COLUMNS if c not in df.columns)
        any_null = F.lit(False)
        for c in present:
            any_null = any_null | F.col(c).isNull()
        reports.append(df.agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.count_if(any_null).cast("bigint").alias("null_lineage_rows"),
        ).select(
            F.lit(name).alias("table_name"),
            F.lit(True).alias("table_exists"),
            "row_count",
            F.lit(missing).alias("missing_lineage_columns"),
            "null_lineage_rows",
        ))
    out = reports[0]
    for more in reports[1:]:
        out = out.unionByName(more)
    first = (
        F.when(~F.col("table_exists"), "missing_table")
        .when(F.col("row_count") == 0, "no_rows")
        .when(F.col("missing_lineage_columns") != "", "missing_lineage_column")
        .when(F.col("null_lineage_rows") > 0, "null_lineage")
    )
    return out.withColumn("first_failure", first).withColumn(
        "passed", F.col("first_failure").isNull())


def type_check(df: DataFrame, required: Sequence[tuple[str, str]]) -> DataFrame:
    """For each required ``(column, type)``: whether the column exists (exact name) and
    how many non-null values fail to convert to the type (surrounding spaces ignored,
    empty text fails). One aggregate pass over the table.
    """
    aggs = []
    for name, typ in required:
        if name in df.columns and typ != "string":
            c = F.col(f"`{name}`")
            text = F.trim(c.cast("string"))
            if typ == "double":
                ok = text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$") | \
                    text.rlike(r"(?i)^[+-]?(nan|inf|infinity)$")
            elif typ in ("int", "bigint"):
                ok = text.rlike(r"^[+-]?[0-9]+$") & text.try_cast(typ).isNotNull()
            else:
                ok = text.try_cast(typ).isNotNull()
            aggs.append(F.count_if(c.isNotNull() & ~ok).cast("bigint").alias(name))
    counts = df.agg(*aggs) if aggs else None
    spark = df.sparkSession
    rows = [(i, n, t, n in df.columns) for i, (n, t) in enumerate(required)]
    base = spark.createDataFrame(rows, "ord int, column_name string, expected_type string, present boolean")
    if counts is None:
        failed = F.when(F.col("present"), F.lit(0)).cast("bigint")
        return base.orderBy("ord").select("column_name", "expected_type", "present",
                                          failed.alias("failed_casts"))
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("column_name"), F.col(f"`{n}`").alias("failed"))
        for n, t in required if n in df.columns and t != "string"
    ])).alias("s")).select("s.column_name", "s.failed")
    # One row per required column on each side.
    joined = base.join(stacked, "column_name", "left")
    return joined.select(
        "column_name", "expected_type", "present",
        F.when(F.col("present"), F.coalesce(F.col("failed"), F.lit(0)))
        .cast("bigint").alias("failed_casts"),
        "ord",
    ).orderBy("ord").drop("ord")
