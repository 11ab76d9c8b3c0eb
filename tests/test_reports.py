"""Latest revisions, duplicates, rejects, facility metrics and summaries on hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tonnage import fields as FD
from tonnage.plans import facilities as FA
from tonnage.plans import reports as R
from tonnage.sources.reports import accepted_revisions, field_check

from .factory import reports


def _rows(spark):
    # Recycled tons mark the revision.
    revisions = [
        ("SW09", "2018", "2019-02-11", 11),
        ("SW09", "2018", "2021-07-30", 12),
        ("SW09", "2018", "2020-05-05", 13),
        ("SW09", "2019", "2020-05-05", 14),
        ("SW08", "2018", "2019-03-01", 15),
        ("SW08", "2018", "2019-04-01", 16),
        ("SW08", "2019", "2022-01-09", 17),
        ("SW08", "2019", "2022-01-08", 18),
    ]
    return reports(spark, [dict(facility_id=f, year=y, modified=f"{d}T08:30:00.000+0000", rec=m) for f, y, d, m in revisions])


def test_latest_keeps_most_recent_and_lists_duplicates(spark):
    raw = _rows(spark)
    assert sorted(r[FD.RECYCLED] for r in R.latest_revisions(raw).collect()) == [12, 14, 16, 17]
    dup = {r["facility_id"]: r["years"] for r in R.duplicate_report(accepted_revisions(raw, [])).collect()}
    assert dup == {"SW09": "2018", "SW08": "2018, 2019"}


def test_latest_is_idempotent_and_partition_independent(spark):
    raw = _rows(spark)
    once = R.latest_revisions(raw)
    again = R.latest_revisions(raw.repartition(7, "Id"))
    assert sorted(once.collect()) == sorted(again.collect())
    from tonnage.operators.latest import keep_latest, recency_rank

    twice = keep_latest(once, ["facility_id", FD.YEAR], recency_rank("modified", ["Id"]))
    assert sorted(twice.collect()) == sorted(once.collect())


def test_null_or_unreadable_time_wins_and_null_keys_group(spark):
    raw = reports(
        spark,
        [
            dict(facility_id="1", year="2022", modified="2030-01-01 00:00:00", rec=1),
            dict(facility_id="1", year="2022", modified="not recorded", rec=2),
            dict(facility_id=None, year=None, modified="2021-01-01T00:00:00.000+0000", rec=3),
            dict(facility_id=None, year=None, modified="2022-01-01T00:00:00.000+0000", rec=4),
        ],
    )
    kept = sorted(r[FD.RECYCLED] for r in R.latest_revisions(raw).collect())
    assert kept == [2, 4]


def test_repeated_export_rows_are_one_revision(spark):
    row = dict(Id="SAME", facility_id="1", year="2022", modified="2022-01-01T00:00:00.000+0000", rec=5)
    raw = reports(spark, [row, row])
    assert R.latest_revisions(raw).count() == 1
    # Copies still count as duplicates: the export holds two rows for the pair.
    assert R.duplicate_report(accepted_revisions(raw, [])).count() == 1


def test_revision_time_forms(spark):
    raw = reports(
        spark,
        [
            dict(Id="a", facility_id="1", modified="2022-03-04T05:06:07.000+0000"),
            dict(Id="b", facility_id="1", modified="2022-03-04T05:06:07"),
            dict(Id="c", facility_id="1", modified="2022-03-04 05:06:07"),
            dict(Id="d", facility_id="1", modified="2022-03-04"),
            dict(Id="e", facility_id="1", modified="2022-02-30 05:06:07"),
        ],
    )
    got = {r["Id"]: r["modified"] for r in accepted_revisions(raw, []).collect()}
    assert got["a"] == got["b"] == got["c"] and got["a"].isoformat().startswith("2022-03-04T05:06:07")
    assert got["d"] is None and got["e"] is None


def test_filter_is_exact(spark):
    raw = reports(
        spark,
        [
            dict(facility_id="1", Status__c="submitted"),
            dict(facility_id="2", record_type="Annual Report Amendment"),
            dict(facility_id="3"),
        ],
    )
    assert [r["facility_id"] for r in accepted_revisions(raw, []).collect()] == ["3"]


def test_rejects_list_every_reason_sorted(spark):
    raw = reports(
        spark,
        [
            dict(Id="x", Status__c="Draft", record_type=None, facility_id=None, year=" FY21", modified="soon"),
            dict(Id="y", facility_id="1", year="2021", modified="2021-01-01 00:00:00"),
        ],
    )
    rows = R.report_rejects(raw).collect()
    assert [(r["Id"], r["reasons"]) for r in rows] == [
        ("x", ["bad_time", "bad_year", "no_facility_id", "not_annual", "not_submitted"])
    ]


def test_field_check_names_every_missing_field(spark):
    raw = reports(spark, [dict(facility_id="1")]).drop(FD.PHONE, FD.COMPOSTED_TOTAL)
    with pytest.raises(ValueError) as err:
        field_check(spark, raw.schema)
    assert FD.PHONE in str(err.value) and FD.COMPOSTED_TOTAL in str(err.value)
    assert field_check(spark, reports(spark, [dict(facility_id="1")]).schema).count() == 49


def test_facility_metrics_propagate_nulls(spark):
    tons = dict(year="2020", msw=40, rec=15, comp=20, dig=5, land=24)
    raw = reports(
        spark,
        [
            dict(tons, facility_id="full"),
            dict(tons, facility_id="gap", comp=None),
            dict(tons, facility_id="idle", rec=0, comp=0, dig=0, land=0),
        ],
    )
    got = {r["id"]: r for r in FA.facility_metrics(R.latest_revisions(raw)).collect()}
    full = got["full"]
    assert [full[f"msw_{t}"] for t in ("recycled", "composted", "digested", "landfilled")] == pytest.approx([6, 8, 2, 24])
    assert full["msw_recycling_rate"] == pytest.approx(40)
    assert got["gap"]["msw_recycled"] == pytest.approx(6) and got["gap"]["msw_composted"] is None
    assert got["gap"]["msw_recycling_rate"] is None and got["idle"]["msw_recycling_rate"] is None


def test_latest_contact_details_replace_names(spark):
    raw = reports(
        spark,
        [
            dict(facility_id="SW0123", year="2022", modified="2022-01-01 00:00:00", name="foo", **{FD.DROP_OFF: "Yes"}, rec=1),
            dict(facility_id="SW0123", year="2021", modified="2022-10-01 00:00:00", name="Foo", **{FD.DROP_OFF: "No"}, rec=2),
        ],
    )
    latest = R.latest_revisions(raw)
    contact = R.latest_per_facility(latest).collect()
    assert [(r["id_"], r["facility_name"], r["accept_material_dropped_off_by_"]) for r in contact] == [("123", "Foo", "No")]
    summary = FA.facility_summary(latest).collect()
    assert {r["facility_name"] for r in summary} == {"Foo"} and len(summary) == 2


def test_tons_diverted_reads_nulls_as_zero_and_zero_as_null(spark):
    raw = reports(
        spark,
        [
            dict(facility_id="SW001", year="2022", name="A", rec=None, Total_Materials_combusted__c=5),
            dict(facility_id="SW002", year="2022", name="B", rec=0),
        ],
    )
    got = {r["id_"]: r for r in FA.facility_tons_diverted(R.latest_revisions(raw)).collect()}
    assert got["1"]["tons_of_material_diverted_from_"] == 5 and got["1"]["tons_recycled_at_recycle_fac"] is None
    assert got["2"]["tons_of_material_diverted_from_"] is None


def test_short_id_collisions(spark):
    raw = reports(spark, [dict(facility_id="SW10042"), dict(facility_id="SW00042"), dict(facility_id="SW00043")])
    rows = R.short_id_collisions(accepted_revisions(raw, [])).collect()
    assert [(r["short_id"], r["facility_ids"], r["n_ids"]) for r in rows] == [("42", ["SW00042", "SW10042"], 2)]


def test_drop_null_year_facilities_treats_null_id_as_one_facility(spark):
    raw = reports(
        spark,
        [
            dict(facility_id="SW01", year="2022"),
            dict(facility_id="SW01", year="2023"),
            dict(facility_id="SW03", year="2022"),
            dict(facility_id="SW03", year=None),
            dict(facility_id=None, year=None),
            dict(facility_id=None, year="2022"),
            dict(facility_id="SW04", year=""),
        ],
    )
    kept = R.drop_null_year_facilities(R.latest_revisions(raw)).select("facility_id", FD.YEAR).collect()
    assert sorted((r[0], r[1]) for r in kept) == [("SW01", "2022"), ("SW01", "2023"), ("SW04", "")]


def test_keep_latest_plan_combines_before_the_shuffle(spark):
    raw = _rows(spark)
    plan = R.latest_revisions(raw)._jdf.queryExecution().executedPlan().toString()
    assert "partial_max_by" in plan and "Window" not in plan


def test_require_periods_fails_naming_the_missing_year(spark):
    raw = reports(spark, [dict(facility_id="1", year="2025")])
    periods = R.require_periods(R.latest_revisions(raw), 2025)
    row = periods.collect()[0]
    assert (row["n_current"], row["n_previous"], row["has_previous"]) == (1, 0, False)
    with pytest.raises(ValueError, match="2024"):
        R.check_periods(periods)
    assert periods.select(F.col("current_year")).collect()[0][0] == 2025
