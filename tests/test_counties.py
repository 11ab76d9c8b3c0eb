"""County allocation, summary, statewide metrics and recovery rate on hand-built reports."""

from __future__ import annotations

import math

import pytest

from tonnage.plans import counties as C
from tonnage.plans import reports as R

from .factory import reports


def _latest(raw):
    return R.latest_revisions(raw)


def _by_name(df, year=2022):
    return {r["name"]: r for r in df.where(f"data_year = {year}").collect()}


def test_shares_split_tons_between_counties_and_out_of_state(spark):
    raw = reports(
        spark,
        [
            dict(facility_id="SW11", year="2019", msw=40, rec=25, comp=5, dig=0, land=60, Alder_County__c=20, Basin_Ridge_County__c=70, oos=10),
            dict(facility_id="SW12", year="2019", msw=100, rec=0, comp=30, dig=6, land=9, Alder_County__c=100),
            dict(facility_id="SW13", year="2018", msw=100, rec=7, comp=0, dig=0, land=3),
        ],
    )
    summary = C.county_summary(_latest(raw), raw.schema)
    rows = _by_name(summary, 2019)
    # recycled, composted, digested (municipal part only), landfilled, diverted
    expected = {
        "Alder County": (2, 30.4, 6, 21, 38.4),
        "Basin Ridge County": (7, 1.4, 0, 42, 8.4),
        "Out of State": (1, 0.2, 0, 6, 1.2),
        "Statewide": (10, 32, 6, 69, 48),
    }
    for name, tons in expected.items():
        got = [rows[name][f"county_wide_msw_{t}"] for t in ("recycled", "composted", "digested", "landfilled", "diverted_total")]
        assert got == pytest.approx(tons), name
        assert rows[name]["county_wide_msw_recycling_rate"] == pytest.approx(tons[4] / (tons[4] + tons[3]) * 100)
    # Shares that nobody filled in still give a row, with a rate of 0.
    unshared = _by_name(summary, 2018)
    assert set(unshared) == set(expected)
    assert all(r["county_wide_msw_recycled"] == 0 == r["county_wide_msw_recycling_rate"] for r in unshared.values())
    # The in-state figures leave out of state out and take the rate from the sums.
    state = C.statewide_metrics(summary).where("data_year = 2019").collect()[0]
    assert [state[f"statewide_msw_{t}"] for t in ("recycled", "composted", "digested", "landfilled")] == pytest.approx([9, 31.8, 6, 63])
    assert state["statewide_msw_recycling_rate"] == pytest.approx(46.8 / 109.8 * 100)


def test_recovery_rate(spark):
    def pair(year, first, second):
        # 18 and 6 in-state municipal tons
        return [
            dict(facility_id="SW21", year=year, msw=80, oos=25, rec=30, contam=first),
            dict(facility_id="SW22", year=year, msw=50, oos=0, rec=12, contam=second),
        ]

    raw = reports(spark, pair("2019", 10, 40) + pair("2020", None, 40) + pair("2021", None, None) + pair("2022", 100, 40))
    rates = {r["data_year"]: r["annual_recycling_uncontaminated_rate"] for r in C.recovery_rate(_latest(raw)).collect()}
    assert rates[2019] == pytest.approx(80)  # 24 of 20 + 10 tons received
    assert rates[2020] == pytest.approx(240)  # a null contamination counts in the tons recycled only
    assert rates[2021] is None
    assert rates[2022] == 0  # nothing but contamination: no end of tons received


def test_year_texts_stay_apart_and_malformed_years_read_minus_one(spark):
    raw = reports(
        spark,
        [
            dict(facility_id="A", year="2021", msw=100, rec=10, Alder_County__c=100),
            dict(facility_id="B", year=" 2021", msw=100, rec=20, Alder_County__c=100),
            dict(facility_id="C", year="FY21", msw=100, rec=40, Alder_County__c=100),
            dict(facility_id="D", year=None, msw=100, rec=80, Alder_County__c=100),
        ],
    )
    rows = C.county_allocation(_latest(raw), raw.schema).where("name = 'Alder County'").collect()
    got = sorted((r["data_year"], r["county_wide_msw_recycled"]) for r in rows)
    assert got == [(-1, 40.0), (2021, 10.0), (2021, 20.0)]


def test_recycling_rate_infinity_for_negative_landfill(spark):
    raw = reports(spark, [dict(facility_id="A", year="2022", msw=100, rec=10, land=-10, Alder_County__c=100)])
    r = _by_name(C.county_summary(_latest(raw), raw.schema))["Alder County"]
    assert math.isinf(r["county_wide_msw_recycling_rate"]) and r["county_wide_msw_recycling_rate"] > 0


def test_statewide_summary_full_join_and_placeholder(spark):
    raw = reports(
        spark,
        [
            dict(facility_id="A", year="2022", msw=100, rec=10, contam=0, oos=0, Alder_County__c=100),
            dict(facility_id="B", year="FY22", msw=100, rec=10, contam=0, oos=0, Alder_County__c=100),
        ],
    )
    latest = _latest(raw)
    out = C.statewide_summary(C.statewide_metrics(C.county_summary(latest, raw.schema)), C.recovery_rate(latest)).collect()
    assert sorted(r["data_year"] for r in out) == [-1, 2022]
    assert all((r["SHAPE"]["x"], r["SHAPE"]["y"], r["SHAPE"]["srid"]) == (12495000.0, 5188000.0, 4326) for r in out)


def test_approx_active_facilities_matches_exact_counts(spark, data_root):
    from pyspark.sql import functions as F

    from tonnage import fields as FD
    from tonnage.functions import parse_year
    from tonnage.plans.activity import approx_active_facilities

    raw = spark.read.parquet(f"{data_root}/sf0.01/facility_reports.parquet")
    latest = R.latest_revisions(raw, FD.share_columns(raw.schema))
    approx = {(r["name"], r["data_year"]): r["facilities"] for r in approx_active_facilities(latest, raw.schema).collect()}
    dated = latest.where(F.col(FD.YEAR).isNotNull() & F.col("facility_id").isNotNull()).withColumn("y", parse_year(FD.YEAR))
    exact = {}
    for col in FD.share_columns(raw.schema):
        label = FD.share_label(col)
        for r in dated.where(F.col(col) > 0).groupBy("y").agg(F.countDistinct("facility_id").alias("n")).collect():
            exact[(label, r["y"])] = r["n"]
    assert set(approx) == set(exact)
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key


def test_county_share_totals(spark):
    raw = reports(
        spark,
        [
            dict(facility_id="A", year="2022", Alder_County__c=50, Basin_Ridge_County__c=25, oos=25),
            dict(facility_id="B", year="2022", Alder_County__c=80, oos=None),
            dict(facility_id="C", year=None, Alder_County__c=80),
        ],
    )
    got = {r["facility_id"]: r for r in C.county_share_totals(_latest(raw), raw.schema).collect()}
    assert set(got) == {"A", "B"}
    assert (got["A"]["share_total"], got["A"]["n_shares"], got["A"]["off_by"]) == (100, 3, 0)
    assert (got["B"]["share_total"], got["B"]["n_shares"], got["B"]["off_by"]) == (80, 1, -20)
