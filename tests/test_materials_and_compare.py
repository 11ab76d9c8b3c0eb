"""Material weighting and labels, and the period comparison, on hand-built rows."""

from __future__ import annotations

import math

import pytest

from tonnage import fields as FD
from tonnage.operators.compare import compare_periods
from tonnage.plans import materials as M
from tonnage.plans import reports as R
from tonnage.plans import validation as V

from .factory import reports

PAPER = "Total_Paper_Materials_recycled__c"


def test_weighted_material_amounts(spark):
    yard = "Total_Yard_Trimmings_received_C__c"
    raw = reports(
        spark,
        [
            dict(facility_id="SW31", year="2020", cls="Recycling", msw=60, oos=50, rec=40, **{PAPER: 10}),  # weight 0.3
            dict(facility_id="SW32", year="2020", cls="Recycling", msw=25, oos=None, rec=16, **{PAPER: 8}),  # weight 0.25
            dict(facility_id="SW33", year="2020", cls="Composts", msw=50, oos=20, **{FD.COMPOSTED_TOTAL: 30, yard: 12}),  # weight 0.4
        ],
    )
    latest = R.latest_revisions(raw)
    recycled = {r["material"]: (r["amount"], r["percent"]) for r in M.materials_recycled(latest).collect()}
    assert len(recycled) == 13
    assert recycled["Paper and Paperboard"] == pytest.approx((5, 5 / 16))
    assert recycled["Combined Total of Material Recycled"] == pytest.approx((16, 1))
    composted = {r["material"]: (r["amount"], r["percent"]) for r in M.materials_composted(latest).collect()}
    assert composted["Yard Trimmings"] == pytest.approx((4.8, 0.4))
    assert composted["Total Material Received Compost"] == pytest.approx((12, 1))


def test_year_without_qualifying_rows_still_lists_every_material(spark):
    raw = reports(spark, [dict(facility_id="a", year="2022", cls="Composts", msw=100, rec=10, **{PAPER: 10})])
    rows = M.materials_recycled(R.latest_revisions(raw)).collect()
    assert len(rows) == 13 and all(r["amount"] == 0 and r["percent"] is None for r in rows)


def test_by_class_sums_to_recycled(spark):
    rows = [
        dict(facility_id="a", year="2022", cls="Recycling", msw=100, rec=10, **{PAPER: 3}),
        dict(facility_id="b", year="2022", cls="Recycling Facility Non-Permitted", msw=50, rec=10, **{PAPER: 4}),
        dict(facility_id="c", year="2022", cls="Class 1", msw=50, rec=10, **{PAPER: 4}),
        dict(facility_id="d", year="2022", cls=None, msw=50, rec=10, **{PAPER: 4}),
    ]
    latest = R.latest_revisions(reports(spark, rows))
    by_class = M.material_amounts_by_class(latest).where("set = 'recycled' AND classification LIKE 'Recycling%'")
    total = {}
    for r in by_class.collect():
        total[r["material"]] = total.get(r["material"], 0) + r["amount"]
    direct = {r["material"]: r["amount"] for r in M.materials_recycled(latest).collect()}
    assert total == pytest.approx(direct)
    assert M.material_amounts_by_class(latest).count() == 3 * 26


EXPECTED_LABELS = {
    "Combined_Total_of_Material_Recycled__c": "Combined Total of Material Recycled",
    "Total_Paper_Materials_recycled__c": "Paper and Paperboard",
    "Total_Plastic_Materials_recycled__c": "Plastic",
    "Total_Tires_recycled__c": "Tires",
    "Total_ICD_recycled__c": "Industrial, Construction, and Demolition Materials",
    "Total_SW_Stream_Materials_recycled__c": "Other Solid Waste Stream Materials",
    "Total_Material_Received_Compost__c": "Total Material Received Compost",
    "Total_Paper_and_Paperboard_receiced_C__c": "Paper and Paperboard",
    "Total_Yard_Trimmings_received_C__c": "Yard Trimmings",
    "Total_Agricultural_Organics_received__c": "Agricultural Organics",
    "Total_BFS_received__c": "Biosolids, Food Processing Residuals, and Sewage Sludge",
    "Total_Other_CM_received__c": "Other Compostable Material",
}


def test_material_labels(spark):
    raw = reports(spark, [dict(facility_id="a")])
    got = {r["column_name"]: (r["label"], r["set"], r["is_total"]) for r in M.material_labels(spark, raw).collect()}
    assert len(got) == 26
    for column, label in EXPECTED_LABELS.items():
        assert got[column][0] == label
    assert got[FD.RECYCLED_TOTAL][2] and got[FD.COMPOSTED_TOTAL][2]


def test_period_comparison(spark):
    # entity: (2024, 2025, change in percent, difference)
    cases = {
        "up": (4, 7, 75, 3),
        "down": (250, 100, -60, -150),
        "same": (9, 9, 0, 0),
        "from below zero": (-5, 5, -200, 10),
        "idle": (0, 0, None, 0),
        "from zero": (0, -3, -math.inf, -3),
        "unknown": (None, 2, None, None),
    }
    rows = [(e, y, None if v is None else float(v)) for e, c in cases.items() for y, v in zip((2024, 2025), c)]
    rows += [("closed", 2024, 6.5), ("opened", 2025, 1.5), ("older", 2023, 8.0)]
    df = spark.createDataFrame(rows, "entity string, year int, m double")
    got = {r["entity"]: r for r in compare_periods(df, ["entity"], "year", 2025, 2024, ["m"]).collect()}
    assert set(got) == {*cases, "closed", "opened"}
    for entity, (before, now, percent, diff) in cases.items():
        assert tuple(got[entity]) == (entity, percent, now, before, diff)
    assert tuple(got["closed"]) == ("closed", None, None, 6.5, None)
    assert tuple(got["opened"]) == ("opened", None, 1.5, None, None)
    assert list(got["up"].asDict()) == ["entity", "m_pct_change", "m_2025", "m_2024", "m_diff"]


def test_facility_comparison_percent_and_shares(spark):
    raw = reports(
        spark,
        [
            dict(facility_id="SW01", year="2024", name="A", cls="Class 1", msw=10, Alder_County__c=80, rec=1),
            dict(facility_id="SW01", year="2025", name="A", cls="Class 1", msw=100, Alder_County__c=40, rec=1),
        ],
    )
    rows = V.facility_comparison_rows(R.drop_null_year_facilities(R.latest_revisions(raw)), raw.schema, 2025)
    metric = V.facility_metric_yoy(rows, 2025).collect()[0]
    assert metric["percent_msw_pct_change"] == pytest.approx(900)
    shares = {r["county"]: r for r in V.facility_share_yoy(rows, raw.schema, 2025).collect()}
    assert set(shares) == {"Alder_County", "Basin_Ridge_County"}
    assert shares["Alder_County"]["pct_change"] == pytest.approx(-50)
    wide = V.facility_yoy(rows, raw.schema, 2025)
    assert "Alder_County_pct_change" in wide.columns and len(wide.columns) == 3 + 4 * 8


def test_state_comparison_recomputes_rate_from_sums(spark):
    from tonnage.plans import counties as C

    tons = {
        ("Alder County", 2024): (6, 2, 0, 12),
        ("Cedar Flat County", 2024): (10, 0, 2, 68),
        ("Alder County", 2025): (9, 3, 0, 28),
        ("Cedar Flat County", 2025): (12, 0, 1, 47),
    }
    cols = "name string, data_year int, " + ", ".join(f"county_wide_msw_{t} double" for t in ("recycled", "composted", "digested", "landfilled"))
    summary = C.with_totals(spark.createDataFrame([(*k, *map(float, v)) for k, v in tons.items()], cols), "county_wide_msw", 0.0)
    r = V.state_yoy(C.statewide_metrics(summary), 2025).collect()[0]
    assert (r["statewide_msw_recycling_rate_2024"], r["statewide_msw_recycling_rate_2025"]) == pytest.approx((20, 25))
    assert (r["statewide_msw_recycling_rate_pct_change"], r["statewide_msw_recycling_rate_diff"]) == pytest.approx((25, 5))
    assert (r["statewide_msw_landfilled_2024"], r["statewide_msw_landfilled_2025"]) == (80, 75)
