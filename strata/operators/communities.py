"""Counties set in relation to their communities: people affected, similar counties, and the
counties that users ask about.

All functions take clean Silver rows. A county's poverty and income are the greatest of its latest
survey year, so that repeated responses change nothing.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.bands import POVERTY_DEFAULT, poverty_band
from strata.operators.dimensions import measure_year_trend

# Counties whose neighbours one task looks up.
BLOCK_COUNTIES = 1000
# Distances that differ by no more than this count as equal.
SAME_DISTANCE = 1e-9

_LETTER_OR_DIGIT = r"[\p{L}\p{N}]"


def county_figures(indicators: DataFrame) -> DataFrame:
    """Poverty and income of every county in its latest survey year."""
    latest = lambda c: F.max(F.struct("acs_year", c))[c].alias(c)
    return indicators.groupBy("county_fips").agg(latest("poverty_pct"), latest("median_household_income"))


def latest_values(trend: DataFrame) -> DataFrame:
    """The latest year of every county and measure, and its value."""
    last = F.max(F.struct("year", "data_value"))
    return (trend.groupBy("county_fips", "measure_id").agg(last.alias("last"))
            .select("county_fips", "measure_id", "last.year", "last.data_value"))


def people_affected(outcomes: DataFrame, indicators: DataFrame) -> DataFrame:
    """People whom each measure concerns, per data year and poverty band of their county.

    ``outcomes`` has the column ``TotalPopulation`` besides those of Silver; the greatest positive
    figure of a county and year counts. Counties without a value, population or poverty figure are
    left out. The last column is the number of people at the rate of the least poor counties."""
    population = (outcomes.where("TotalPopulation > 0").groupBy("county_fips", "year")
                  .agg(F.max("TotalPopulation").cast("long").alias("population")))
    bands = county_figures(indicators).where("poverty_pct is not null").select(
        "county_fips", poverty_band().alias("poverty_band"))
    per_band = (measure_year_trend(outcomes).join(population, ["county_fips", "year"]).join(bands, "county_fips")
                .groupBy("measure_id", "year", "poverty_band")
                .agg(F.count(F.lit(1)).alias("counties"),
                     F.sum(F.col("population") * F.col("data_value") / 100).alias("people"),
                     F.sum("population").alias("population"))
                .withColumn("rate", 100 * F.col("people") / F.col("population")))
    least_poor = F.max(F.when(F.col("poverty_band") == POVERTY_DEFAULT, F.col("rate"))).over(
        Window.partitionBy("measure_id", "year"))
    return per_band.select("measure_id", "year", "poverty_band", "counties", "population", "people", "rate",
                           (F.col("population") * least_poor / 100).alias("people_at_lower_poverty_rate"))


def _nearest(k: int) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
    """The ``k`` nearest of all counties for each county of a block."""
    def run(asking: pd.DataFrame, counties: pd.DataFrame) -> pd.DataFrame:
        names = counties["peer"].to_numpy()
        by_name = np.argsort(np.argsort(names))
        x, y = counties["peer_x"].to_numpy(), counties["peer_y"].to_numpy()
        peers = []
        for name, x0, y0 in zip(asking["county_fips"], asking["x"], asking["y"]):
            distance = np.hypot(x - x0, y - y0)
            order = np.argsort(distance)
            order = order[names[order] != name]
            rank = np.cumsum(np.diff(distance[order], prepend=0.0) > SAME_DISTANCE)
            peers.append(names[order[np.lexsort((by_name[order], rank))[:k]]].tolist())
        return pd.DataFrame({"county_fips": asking["county_fips"], "peers": peers})
    return run


def similar_counties(figures: DataFrame, k: int) -> DataFrame:
    """For every county the ``k`` others nearest to it in poverty and income, nearest first.

    Both figures are divided by their standard deviation over all counties; one that is the same
    everywhere is ignored. Blocks of counties are compared with all others, of which there are as many
    as there are county keys, however many rows were loaded."""
    spread = figures.agg(F.stddev_pop("poverty_pct"), F.stddev_pop("median_household_income"),
                         F.count(F.lit(1))).first()
    scaled = lambda c, by: (F.col(c) / by if by else F.lit(0.0)).alias("xy"[c != "poverty_pct"])
    points = figures.select("county_fips", scaled("poverty_pct", spread[0]),
                            scaled("median_household_income", spread[1]))
    blocks = -(-spread[2] // BLOCK_COUNTIES) or 1
    asking = points.withColumn("block", F.pmod(F.hash("county_fips"), F.lit(blocks)))
    everywhere = points.toDF("peer", "peer_x", "peer_y").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return (asking.groupBy("block").cogroup(everywhere.groupBy("block"))
            .applyInPandas(_nearest(k), "county_fips string, peers array<string>"))


def county_peers(outcomes: DataFrame, indicators: DataFrame, k: int = 10) -> DataFrame:
    """Every county's latest value of each measure beside those of the ``k`` most similar counties
    in the same year: how many report one, their mean, and how many are lower."""
    trend = measure_year_trend(outcomes).select("county_fips", "measure_id", "year", "data_value")
    figures = county_figures(indicators).join(trend.select("county_fips").distinct(), "county_fips", "left_semi")
    own = latest_values(trend).join(similar_counties(figures, k), "county_fips")
    theirs = trend.toDF("peer", "measure_id", "year", "peer_value")
    compared = (own.select("county_fips", "measure_id", "year", "data_value", F.explode("peers").alias("peer"))
                .join(theirs, ["peer", "measure_id", "year"])
                .groupBy("county_fips", "measure_id")
                .agg(F.count(F.lit(1)).alias("reporting"), F.avg("peer_value").alias("peer_avg"),
                     F.count_if(F.col("peer_value") < F.col("data_value")).alias("lower")))
    none = F.lit(0).cast("long")
    return own.join(compared, ["county_fips", "measure_id"], "left").select(
        "county_fips", "measure_id", "year", "data_value", "peers",
        F.coalesce("reporting", none).alias("peers_reporting"), "peer_avg",
        F.coalesce("lower", none).alias("peers_lower"))


def _plain(text: str) -> Column:
    """A text in lower case with single spaces."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def counties_named(questions: DataFrame, counties: DataFrame) -> DataFrame:
    """The counties that questions name, as (question_id, county_fips, state_abbr, county_name).

    A county is named by its name and the word 'County', in any case, as whole words. Where one name
    is the end of a longer one ('Clair' in 'Saint Clair County'), only the longer one counts.
    Counties that share a name are all named. The texts before each 'County' are joined with
    the names, so that no question is held against every county."""
    names = counties.withColumn("name", _plain("county_name")).where("name != ''")
    longest = names.agg(F.max(F.length("name"))).first()[0] or 0
    pieces = F.split(_plain("question_text"), f" county(?!{_LETTER_OR_DIGIT})")
    heads = F.transform(F.sequence(F.lit(1), F.size("pieces") - 1), lambda i: F.concat(
        F.lit(" "), F.array_join(F.slice("pieces", F.lit(1), i), " county")))
    places = (questions.select("question_id", pieces.alias("pieces")).where("size(pieces) > 1").distinct()
              .select("question_id", "pieces", F.posexplode(heads).alias("place", "head"))
              .withColumn("head", F.right("head", F.lit(longest + 1))).where("length(head) > 1"))
    ends = F.transform(
        F.filter(F.sequence(F.lit(2), F.length("head")),
                 lambda i: ~F.substr("head", i - 1, F.lit(1)).rlike(_LETTER_OR_DIGIT)),
        lambda i: F.substr("head", i))
    found = (places.select("question_id", "pieces", "place", F.explode(ends).alias("name"))
             .join(names.select("name").distinct(), "name")
             .groupBy("question_id", "pieces", "place").agg(F.max_by("name", F.length("name")).alias("name")))
    return (found.select("question_id", "name").distinct().join(names, "name")
            .select("question_id", "county_fips", "state_abbr", "county_name").distinct())
