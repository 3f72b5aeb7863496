"""Scorecard of already-scored assistant answers against quality targets."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Quality targets: groundedness, citation correctness and relevance at least these
# shares, failures below this share, 95th-percentile latency at most this many ms.
TARGETS = {
    "grounded_rate": 0.80,
    "citation_rate": 0.85,
    "relevance_rate": 0.80,
    "failure_rate": 0.10,
    "p95_latency_ms": 15000.0,
}


def _share(col: str):
    return F.avg(F.col(col).cast("double"))


def eval_scorecard(scored: DataFrame, targets: dict[str, float] = TARGETS) -> DataFrame:
    """Pass rates, failure rate and p95 latency per question and overall.

    A ``rollup`` on ``question_id`` yields the per-question rows and the overall row
    (question_id null) from one aggregation. The exact percentile interpolates
    linearly at position 0.95 (n - 1) of the sorted latencies; its buffer holds one
    counter per distinct latency value.
    """
    agg = scored.rollup("question_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("responses"),
        _share("grounded").alias("grounded_rate"),
        _share("citation_correct").alias("citation_rate"),
        _share("relevant").alias("relevance_rate"),
        _share("failed").alias("failure_rate"),
        F.percentile(F.col("latency_ms").cast("double"), 0.95).alias("p95_latency_ms"),
        F.grouping("question_id").alias("_overall"),
    )
    meets = (
        (F.col("grounded_rate") >= targets["grounded_rate"])
        & (F.col("citation_rate") >= targets["citation_rate"])
        & (F.col("relevance_rate") >= targets["relevance_rate"])
        & (F.col("failure_rate") < targets["failure_rate"])
        & (F.col("p95_latency_ms") <= targets["p95_latency_ms"])
    )
    return agg.select(
        F.when(F.col("_overall") == 0, F.col("question_id")).cast("bigint").alias("question_id"),
        "responses", "grounded_rate", "citation_rate", "relevance_rate", "failure_rate",
        F.col("p95_latency_ms").cast("double").alias("p95_latency_ms"),
        F.coalesce(meets, F.lit(False)).alias("meets_targets"))


def eval_run_comparison(scored: DataFrame) -> DataFrame:
    """Each evaluation run against the run before it, on the questions that both scored:
    pass rates, and how many questions began to fail or to pass.

    A question passes a run if all its responses there are grounded, correctly cited,
    relevant and not failed. Only the list of runs is ordered in one task.
    """
    good = ~F.col("failed") & F.col("grounded") & F.col("citation_correct") & F.col("relevant")
    results = scored.groupBy("eval_run", "question_id").agg(
        F.bool_and(F.coalesce(good, F.lit(False))).alias("passes"))
    runs = scored.select("eval_run").distinct().withColumn(
        "prev_eval_run", F.lag("eval_run").over(Window.orderBy("eval_run")))
    before = results.select(F.col("eval_run").alias("prev_eval_run"), "question_id",
                            F.col("passes").alias("passed"))
    both = results.join(runs, "eval_run").join(before, ["prev_eval_run", "question_id"])
    compared = both.groupBy("eval_run").agg(
        F.count(F.lit(1)).alias("common_questions"),
        F.avg(F.col("passes").cast("double")).alias("pass_rate"),
        F.avg(F.col("passed").cast("double")).alias("prev_pass_rate"),
        F.count_if(F.col("passed") & ~F.col("passes")).alias("newly_failing"),
        F.count_if(~F.col("passed") & F.col("passes")).alias("newly_passing"))
    return (runs.join(compared, "eval_run", "left")
            .fillna(0, ["common_questions", "newly_failing", "newly_passing"]))
