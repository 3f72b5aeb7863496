"""Reading the quality audit log: newest runs and pass-rate trends.

The log holds one row per dataset per run, so it grows with the number of runs, not
with the data; a window over one dataset's runs is small by construction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AUDIT_COLUMNS = ["layer", "dataset", "rows_total", "rows_clean", "rows_quarantine",
                 "pass_rate", "status", "run_ts"]


def latest_runs(audit: DataFrame, n: int = 10) -> DataFrame:
    """The newest ``n`` audit rows (run time descending, then dataset)."""
    return audit.orderBy(F.col("run_ts").desc(), F.col("dataset").asc()).limit(n)


def quality_trend(audit: DataFrame) -> DataFrame:
    """Per dataset and run: previous pass rate, its change, and the running share of
    runs that did not fail. Copies of one run sit next to each other and show a
    change of 0."""
    order = [F.col("run_ts"), F.col("status"), F.col("pass_rate"), F.col("rows_total"),
             F.col("rows_clean"), F.col("rows_quarantine"), F.col("layer")]
    w = Window.partitionBy("dataset").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prev = F.lag("pass_rate").over(w)
    not_failed = F.when(F.col("status") != "FAIL", 1).otherwise(0)
    return audit.select(
        "dataset", "run_ts", "pass_rate",
        prev.alias("prev_pass_rate"),
        (F.col("pass_rate") - prev).alias("pass_rate_change"),
        (F.sum(not_failed).over(running) / F.count(F.lit(1)).over(running))
        .cast("double").alias("non_fail_share"))
