"""Overdue reports, histories, slips and restatements, worked out by hand for made-up reports."""

from __future__ import annotations

import datetime as dt

import pytest

from tonnage import fields as FD
from tonnage import jobs
from tonnage.plans import directory as D
from tonnage.plans import monitoring as M
from tonnage.plans.reports import latest_revisions

from .factory import reports


def _sites(spark, rows):
    return spark.createDataFrame(rows, "row_id long, sheet string, id_ string, facility_name string, status string, latitude double, longitude double")


def test_a_name_that_returns_starts_a_new_period(spark):
    def row(i, day, name, cls="Composts", **more):
        return {"Id": i, "facility_id": "SW00001", "modified": f"2024-{day} 00:00:00", "name": name, "cls": cls, **more}

    raw = reports(spark, [
        row("a", "01-05", "Yard"),
        row("a", "01-05", "Yard"),  # exported twice
        row("b", "01-20", "Yard"),
        row("d", "03-02", "yard"),
        row("c", "03-02", "Yard"),  # same time: the lesser Id comes first
        row("e", "05-01", "Yard", None),
        row("f", "06-01", "Yard", None),
        row("g", "07-01", "Yard"),
        row("h", "08-01", "Other", Status__c="Draft"),
        {"Id": "i", "facility_id": "SW00001", "modified": None, "name": "Other"},
        {"Id": "j", "facility_id": None, "modified": "2024-01-01 00:00:00", "name": "Other"},
    ])
    got = [tuple(r)[1:] for r in M.facility_history(raw).orderBy("period").collect()]

    def day(month, of_month):
        return dt.datetime(2024, month, of_month)

    assert got == [
        (1, "Yard", "Composts", day(1, 5), day(3, 2), 3),
        (2, "yard", "Composts", day(3, 2), day(5, 1), 1),
        (3, "Yard", None, day(5, 1), day(7, 1), 2),
        (4, "Yard", "Composts", day(7, 1), None, 1),
    ]


def test_outliers_are_measured_against_the_other_years(spark):
    values = {"2019": 2.0, "2020": 4.0, "2021": 3000.0, "2022": -5.0, "2023": None, "2024": 0.0}
    rows = [{"facility_id": "SW00001", "year": y, "name": f"N{y}", "land": v} for y, v in values.items()]
    rows += [{"facility_id": "SW00002", "year": "2020", "land": 9e9}, {"facility_id": "SW00003", "year": "2020", "land": -1.0}]
    rows += [{"facility_id": "SW00004", "year": y, "land": v} for y, v in (("2020", 1.0), ("2021", 100.0))]
    latest = latest_revisions(reports(spark, rows))
    found = M.measure_outliers(latest, [FD.MSW_PERCENT, FD.LANDFILLED]).collect()
    got = {(r.facility_id, r[FD.YEAR]): (r.measure, r.facility_name, r.reason, r.value, r.typical, r.times) for r in found}
    assert got == {
        ("SW00001", "2021"): (FD.LANDFILLED, "N2021", "high", 3000.0, 3.0, 1000.0),
        ("SW00001", "2022"): (FD.LANDFILLED, "N2022", "negative", -5.0, 4.0, -1.25),
        ("SW00003", "2020"): (FD.LANDFILLED, None, "negative", -1.0, None, None),
        ("SW00004", "2021"): (FD.LANDFILLED, None, "high", 100.0, 1.0, 100.0),
    }


def test_a_revision_corrected_after_the_release_counts_there(spark):
    def row(facility, time, rec, **more):
        return {"facility_id": facility, "year": "2023", "modified": time, "rec": rec, "msw": 100, "land": 0, "comp": 0, "dig": 0, "Alder_County__c": 100, **more}

    raw = reports(spark, [
        row("SW00001", "2024-03-01 00:00:00", 10),
        row("SW00001", "2024-05-19 23:59:59", 20),
        row("SW00001", "2024-05-20 00:00:00", 50),  # corrected after the release
        row("SW00002", "2025-01-01 00:00:00", 5),
        row("SW00003", "2025-01-01 00:00:00", 7, year="2022.0"),
        row("SW00003", "2025-01-01 00:00:00", 7, year=" 2021"),
    ], ("Alder_County__c",))
    got = {(r.data_year, r["name"], r.metric): (r.released, r.current, r["diff"], r.pct_change) for r in M.release_restatements(raw, raw.schema).collect()}
    assert {y for y, _, _ in got} == {2021, 2023} and len(got) == 2 * 3 * 6
    assert got[2023, "Alder County", "msw_recycled"] == got[2023, "Statewide", "msw_recycled"] == (20.0, 55.0, 35.0, 175.0)
    assert got[2023, "Alder County", "msw_landfilled"] == (0.0, 0.0, 0.0, None)
    assert got[2023, "Alder County", "msw_recycling_rate"] == (100.0, 100.0, 0.0, 0.0)
    assert got[2021, "Alder County", "msw_recycled"] == (None, 7.0, None, None)


def test_overdue_facilities(spark):
    def row(facility, year, **more):
        return {"facility_id": facility, "year": year, "modified": f"{year.strip()[:4]}-12-01 00:00:00", "name": f"{facility} {year}", **more}

    raw = reports(spark, [
        row("SW00001", "2024", rec=3, land=2),
        row("SW00001", "2025", Status__c="Draft"),
        row("SW00001", "2025", Status__c="Draft"),
        row("SW00001", "2025", record_type="Quarterly Report", Status__c="Rejected"),
        row("SW00002", "2024"),
        row("SW00002", " 2025"),
        row("SW00003", "2023"),
        row("SW00004", "2024", modified=None, rec=0),
    ])
    sites = _sites(spark, [(1, "Facilities", "1", "A", "Open", 1.0, 1.0), (2, "Facilities", "1", "A", "Closed", 1.0, 1.0), (3, "Facilities", "1", "A", None, 1.0, 1.0)])
    got = [tuple(r) for r in M.overdue_reports(raw, latest_revisions(raw), sites, 2025).orderBy("facility_id").collect()]
    assert got == [
        ("SW00001", "1", "SW00001 2024", None, None, ["Draft"], ["Closed", "Open"], 3.0, 2.0),
        ("SW00004", "4", None, None, None, [], [], None, None),
    ]


def test_reasons_why_the_layer_lacks_a_site(spark):
    sites = _sites(spark, [
        (1, "Facilities", "1", "Whole", "Open", 40.0, -111.0),
        (2, "Facilities", "2", "Shut", "Closed", 0.0, -111.0),
        (3, "Facilities", "3", "Nowhere", "OPEN", 40.0, -111.0),
        (4, "UOCCs", None, "Oil", "Open", 40.0, -111.0),
        (5, "Facilities", "5", "Twice", "Open", 40.0, -111.0),
        (6, "UOCCs", "1", "Unknown", None, 40.0, None),
    ])
    county = {1: ["Alder", "Basin"], 3: [None], 4: ["Alder"], 5: ["Alder"]}
    pairs = spark.createDataFrame([(i, c) for i, names in county.items() for c in names], "row_id long, county_name string")
    summary = spark.createDataFrame(
        [(2025, "1", 5.0, None), (2025, "5", None, None), (2025, "5", None, 2.0), (2024, "3", 1.0, 1.0), (2025, "3", None, None), (2025, None, 1.0, 1.0)],
        f"data_year int, id_ string, {D.TONNAGE_COLUMNS[0]} double, {D.TONNAGE_COLUMNS[1]} double",
    )
    found = D.facility_layer_rejects(sites, sites.join(pairs, "row_id"), summary, 2025).collect()
    assert {r.row_id: (r.published, r.reasons, r.summary_rows) for r in found} == {
        2: (False, ["no_coordinates", "not_open"], 0),
        3: (True, ["no_county", "no_tonnage"], 1),
        5: (True, ["overlay_conflict"], 2),
        6: (False, ["no_coordinates", "not_open"], 1),
    }


@pytest.mark.parametrize("job", [M.facility_history, lambda raw: M.release_restatements(raw, raw.schema)])
def test_no_reports(spark, job):
    assert job(reports(spark, [])).count() == 0


def test_progress_counts_what_was_known_on_each_day(spark):
    def row(i, facility, year, modified, land, **more):
        return {"Id": i, "facility_id": facility, "year": year, "modified": modified, "Alder_County__c": 100, "oos": 50, "land": land, "msw": 100, "rec": 2 * land, **more}

    raw = reports(spark, [
        row("a", "SW1", "2023", "2024-03-31 23:59:59", 1),
        row("b", "SW1", "2023", "2024-04-20 00:00:00", 10),  # a correction
        row("b", "SW1", "2023", "2024-04-20 00:00:00", 10),  # exported twice
        row("c", "SW2", "2023", "2024-05-01 00:00:00", 100),
        row("d", "SW1", "2024", "2025-05-15 00:00:00", 5),
        row("e", None, "2024", None, 7),
        row("f", "SW3", "2024", "2025-01-01 00:00:00", 9, Status__c="Draft"),
    ])
    got = {(r.data_year, r.check_date.month): tuple(r)[2:] for r in M.filing_progress(raw, raw.schema).collect()}
    assert got == {
        (2023, 4): (1, 0, 2.0, 1.0),
        (2023, 5): (1, 0, 20.0, 10.0),
        (2023, 6): (2, 0, 220.0, 110.0),
        (2024, 4): (0, 2, 14.0, 7.0),
        (2024, 5): (0, 2, 14.0, 7.0),
        (2024, 6): (1, 1, 24.0, 12.0),
    }


def test_change_drivers_and_flows_by_hand(spark):
    raw = reports(spark, [
        {"facility_id": "SW00001", "year": "2024", "name": "Old", "modified": "2025-01-01 00:00:00", "Alder_County__c": 50, "oos": 50, "land": 10},
        {"facility_id": "SW00001", "year": "2025", "name": "New", "modified": "2026-01-01 00:00:00", "Alder_County__c": 100, "oos": 0, "land": 20},
        {"facility_id": None, "year": "2025", "name": "Nobody", "Alder_County__c": 10, "oos": -10, "land": 30},
    ])
    latest = latest_revisions(raw)
    got = {(r.name, r.facility_id): tuple(r)[3:] for r in M.county_change_drivers(latest, raw.schema, 2025).collect()}
    assert got == {
        ("Alder County", "SW00001"): ("New", 20.0, 5.0, 15.0, 300.0),
        ("Alder County", None): (None, 3.0, 0.0, 3.0, 60.0),
        ("Out of State", "SW00001"): ("New", 0.0, 5.0, -5.0, -100.0),
        ("Out of State", None): (None, -3.0, 0.0, -3.0, -60.0),
        ("Statewide", "SW00001"): ("New", 20.0, 10.0, 10.0, 100.0),
    }

    placed = spark.createDataFrame([("1", "Basin"), ("1", "Basin"), ("1", None), ("2", "Basin")], "id_ string, county_name string")
    short = latest.select(M.short_facility_id("facility_id").alias("id_")).where("id_ IS NOT NULL").first().id_
    placed = placed.replace({"1": short}, subset=["id_"])
    flows = {tuple(r)[:3]: r.msw_landfilled for r in M.county_waste_flows(latest, raw.schema, placed).collect()}
    assert flows == {
        (2024, "Alder County", "Basin County"): 5.0,
        (2024, "Out of State", "Basin County"): 5.0,
        (2025, "Alder County", "Basin County"): 20.0,
        (2025, "Alder County", None): 3.0,
        (2025, "Out of State", None): -3.0,
    }
    two = placed.unionByName(spark.createDataFrame([(short, "Alder")], placed.schema))
    assert {r.to_name for r in M.county_waste_flows(latest, raw.schema, two).collect()} == {None}


def test_drivers_and_flows_add_up_to_the_county_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    parts = jobs.county_change_drivers(spark, folder).groupBy("name", "metric").sum("diff", "pct_points").collect()
    whole = {r.name: r for r in jobs.county_yoy(spark, folder).collect()}
    assert {p.name for p in parts} <= whole.keys()
    for name, metric, diff, points in parts:
        assert diff == pytest.approx(whole[name][f"county_wide_{metric}_diff"], rel=1e-6, abs=1e-6)
        change = whole[name][f"county_wide_{metric}_pct_change"]
        if change is not None and abs(change) != float("inf"):
            assert points == pytest.approx(change, rel=1e-6, abs=1e-6)

    tons = ("recycled", "composted", "digested", "landfilled")
    flows = jobs.county_waste_flows(spark, folder).groupBy("data_year", "from_name").sum(*[f"msw_{t}" for t in tons]).collect()
    allocated = jobs.county_allocation(spark, folder).groupBy("data_year", "name").sum(*[f"county_wide_msw_{t}" for t in tons]).collect()
    got, expected = ({tuple(r)[:2]: tuple(r)[2:] for r in rows if any(r[2:])} for rows in (flows, allocated))
    assert got.keys() == expected.keys()
    assert all(got[k] == pytest.approx(expected[k], rel=1e-9) for k in got)
