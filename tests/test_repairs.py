"""Repair of lost county keys, and Gold tables that are updated county by county."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from strata.operators import dimensions, gold
from strata.plans import structured
from strata.plans.common import StructuredInputs, lakehouse, structured_inputs


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for k, y in enumerate(b, 1):
            last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (x != y))
    return row[-1]


def test_key_repair_equals_brute_force(spark, odd):
    table = spark.read.parquet(f"{odd}/outcome_records.parquet")
    # Made-up rows: damaged keys with exact, misspelt, ambiguous, unknown and missing names.
    made = [("1001", "AL", "Autauga"), ("1003", "AL", "Autaugb"), ("1005", "AL", "Peña"), (None, "AL", " autauga "), ("", "al", "Autaugx"),
            ("x", "AL", "Pena"), ("x", "AL", "Pena"), ("1234567", "AL", "Elsewhere"), ("x", None, "Autauga"), ("x", "GA", "Autauga"), ("x", "AL", "")]
    rows = table.unionByName(spark.createDataFrame(made, "LocationID string, StateAbbr string, LocationName string"), allowMissingColumns=True)
    named = lambda v: (v or "").strip(" ").lower() or None
    known, asked = set(), {}
    for key, state, name in rows.select("LocationID", "StateAbbr", "LocationName").collect():
        key = None if key is None else key.strip(" ")
        if key and key.isascii() and key.isdigit() and len(key) <= 5:
            known.add((named(state), named(name), key.zfill(5)))
        else:
            place = (key, named(state), named(name))
            asked[place] = asked.get(place, 0) + 1
    want = {}
    for (key, state, name), n in asked.items():
        near = [(_distance(name, k), c) for s, k, c in known if None not in (state, name, s, k) and s == state]
        least = min((d for d, _ in near if d <= 2), default=None)
        found = sorted({c for d, c in near if d == least})
        want[key, state, name] = (n, found[0] if len(found) == 1 else None, least, found)
    repairs = dimensions.county_key_repair(rows)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in repairs.collect()} == want
    repaired = dimensions.with_repaired_keys(rows, repairs)
    assert repaired.columns == rows.columns
    assert repaired.count() == sum(n for n, county, _, _ in want.values() if county)
    assert {(r[0], r[1]) for r in repaired.where("LocationName = 'Pena'").select("LocationID", "StateAbbr").collect()} == {("01005", "AL")}


def test_incremental_gold_equals_a_rebuild(spark, sf001):
    now = structured_inputs(spark, sf001)
    bronze, indicators = now.outcome_bronze, now.indicator_bronze
    late = F.xxhash64("LocationID", "Year", "MeasureId")
    county = F.lpad(F.trim(F.col("LocationID")), 5, "0")
    counties = sorted(r[0] for r in now.gold.select("county_fips").distinct().collect())
    gone, corrected, loaded = counties[:3]
    states = [
        StructuredInputs(bronze.where(county != loaded), lambda: indicators, now.run_ts),
        StructuredInputs(bronze.where(county != gone).withColumn(
            "Data_Value", F.when((county == corrected) & (F.pmod(late, F.lit(2)) == 0), "1.5").otherwise(F.col("Data_Value"))),
            lambda: indicators, now.run_ts),
    ]
    lake = lakehouse(spark, f"/incremental/{uuid.uuid4().hex}")
    before = None
    for state in states:
        changes = {r["county_fips"]: r for r in structured.gold_incremental(lake, state).collect()}
        stored = lake.read_current(structured.GOLD_TABLE)
        want = state.gold
        assert sorted(map(str, stored.select(*gold.GOLD_COLUMNS).collect())) == sorted(map(str, want.collect()))
        if before is not None:
            assert set(changes) <= {gone, corrected, loaded} and changes[gone]["rows_after"] == changes[loaded]["rows_before"] == 0
            assert all(r["rows_after"] == r["rows_before"] - r["rows_removed"] + r["rows_added"] for r in changes.values())
        before = stored
    assert structured.gold_incremental(lake, states[1]).count() == 0
