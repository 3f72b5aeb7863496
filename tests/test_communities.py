"""People affected, similar counties and the counties that questions name."""

from __future__ import annotations

import pytest

from strata.operators.communities import counties_named, similar_counties
from strata.plans import communities, communities_sql
from tests.compare import assert_same_rows


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("job,sql", [
    (communities.people_affected, communities_sql.PEOPLE_AFFECTED_SQL),
    (communities.county_peers, communities_sql.COUNTY_PEERS_SQL),
], ids=["people_affected", "county_peers"])
def test_job_matches_sql(spark, request, tables, job, sql):
    base = request.getfixturevalue(tables)
    assert_same_rows(job(spark, base), base, sql)


def test_similar_counties_with_ties_and_a_figure_without_spread(spark):
    rows = [("a", 1.0, 5.0), ("d", 2.0, 5.0), ("c", 2.0, 5.0), ("b", 9.0, 5.0)]
    figures = spark.createDataFrame(rows, "county_fips string, poverty_pct double, median_household_income double")
    found = {r[0]: r[1] for r in similar_counties(figures, 2).collect()}
    assert found == {"a": ["c", "d"], "b": ["c", "d"], "c": ["d", "a"], "d": ["c", "a"]}
    assert similar_counties(figures.limit(0), 2).count() == 0


def test_counties_named_in_questions(spark):
    # Questions and counties are made up for this test.
    counties = spark.createDataFrame(
        [("1", "AA", "Clair"), ("2", "BB", "Saint Clair"), ("3", "CC", "Clair"), ("4", "DD", "Do\u00f1a-Ana"),
         ("5", "EE", None), ("6", "FF", ""), ("7", "GG", "Old County Road")],
        "county_fips string, state_abbr string, county_name string")
    questions = spark.createDataFrame(
        [(1, "How is saint  CLAIR\ncounty doing?"), (2, "Clair County, Saint Clair County"), (3, "(Clair County)"),
         (4, "Eclair County"), (5, "Clair Countyside"), (6, "do\u00f1a-ana county or dona-ana county"), (7, None),
         (8, "county"), (9, "In Old County Road County and clair county Clair County"), (10, " County")],
        "question_id long, question_text string")
    found = counties_named(questions, counties).collect()
    assert sorted((r["question_id"], r["county_fips"]) for r in found) == [
        (1, "2"), (2, "1"), (2, "2"), (2, "3"), (3, "1"), (3, "3"), (6, "4"), (9, "1"), (9, "3"), (9, "7")]


def test_question_facts_are_the_latest_values(spark, odd):
    rows = communities.question_county_facts(spark, odd).collect()
    keys = [(r["question_id"], r["county_fips"], r["measure_id"]) for r in rows]
    assert len(keys) == len(set(keys))
