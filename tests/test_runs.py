"""Whole runs: refresh with a restart, merges in any order, streaming with a restart."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tonnage import fields as FD
from tonnage.plans import reports as R
from tonnage.plans.merge import COUNTS, merge_batch, merge_batches, read_latest_table
from tonnage.plans.runs import PUBLISHED, refresh, run_validation
from tonnage.sources import publish as P
from tonnage.streaming.latest import county_summary_stream, latest_revision_stream

from .compare import assert_same_rows
from .factory import reports

RUN_DATE = dt.date(2026, 4, 1)


@pytest.fixture(scope="module")
def sample(data_root):
    folder = f"{data_root}/sf0.001"
    if not os.path.exists(folder):
        pytest.skip("no sf0.001 sample")
    return folder


def _published(spark, root):
    rec = P.current(spark, root)
    return {t: spark.read.parquet(rec["tables"][t]).collect() for t in PUBLISHED}


def test_refresh_restart_equals_clean_refresh(spark, sample, scratch, monkeypatch):
    clean_root, restart_root = f"{scratch}/clean", f"{scratch}/restart"
    audit = refresh(spark, sample, clean_root, RUN_DATE, 2025).collect()
    assert sorted(r["table_name"] for r in audit) == sorted(PUBLISHED)
    write, calls = P.write_table, []

    def write_and_stop(df, path, fmt="parquet"):
        calls.append(path)
        if len(calls) == 6:
            df.limit(1).write.parquet(f"{path}/_temporary/0")
            raise RuntimeError("stopped during a write")
        return write(df, path, fmt)

    monkeypatch.setattr(P, "write_table", write_and_stop)
    with pytest.raises(RuntimeError, match="stopped"):
        refresh(spark, sample, restart_root, RUN_DATE, 2025)
    monkeypatch.undo()
    # A run can also stop while it writes a commit record.
    os.makedirs(f"{restart_root}/{P.COMMITS}/attempt=stopped/_temporary")
    # A stopped run commits nothing and appends no audit rows.
    assert P.current(spark, restart_root) is None
    assert not os.path.exists(f"{restart_root}/audit")
    rerun = refresh(spark, sample, restart_root, RUN_DATE, 2025).collect()
    clean, restarted = _published(spark, clean_root), _published(spark, restart_root)
    for table in PUBLISHED:
        assert_same_rows(restarted[table], clean[table], rel=0, label=table)
    assert {r["table_name"]: r["rows_loaded"] for r in rerun} == {r["table_name"]: r["rows_loaded"] for r in audit}
    assert spark.read.parquet(f"{restart_root}/audit").count() == len(PUBLISHED)
    assert {r["rows_loaded"] for r in rerun if r["table_name"] == "counties"} == {len(clean["counties"])}
    assert P.read_committed(spark, restart_root, "facilities").count() == len(clean["facilities"])
    assert "conflict" in P.current(spark, restart_root)["tables"]["overlay_conflicts"]
    # After a finished run nothing is reused, and a commit that stopped doesn't block later ones.
    os.makedirs(f"{restart_root}/{P.COMMITS}/attempt=stopped2")
    before = P.current(spark, restart_root)
    refresh(spark, sample, restart_root, RUN_DATE, 2025)
    after = P.current(spark, restart_root)
    assert after["commit"] == before["commit"] + 1 and not set(after["tables"].values()) & set(before["tables"].values())


def _raw(spark, sample):
    return spark.read.parquet(f"{sample}/facility_reports.parquet")


def test_merges_in_any_order_equal_latest_revisions(spark, sample, scratch):
    raw = _raw(spark, sample)
    expected = R.latest_revisions(raw).collect()
    parts = raw.randomSplit([1.0, 1.0, 1.0], seed=11)
    forward = merge_batches(spark, f"{scratch}/fwd", [(f"b{i}", p) for i, p in enumerate(parts)])
    backward = merge_batches(spark, f"{scratch}/bwd", [(f"b{i}", p) for i, p in reversed(list(enumerate(parts)))])
    assert_same_rows(forward.collect(), expected, rel=0, label="forward")
    assert_same_rows(backward.collect(), expected, rel=0, label="backward")
    # Replaying a merged batch is skipped and leaves the table unchanged.
    assert merge_batch(spark, f"{scratch}/fwd", parts[0], "b0") is False
    assert_same_rows(read_latest_table(spark, f"{scratch}/fwd").collect(), expected, rel=0, label="replay")


def test_a_small_batch_writes_about_its_own_size(spark, scratch):
    def batch(first, n, time):
        rows = [{"Id": f"{time}-{i}", "facility_id": f"SW{i:05d}", "year": str(2020 + i % 3), "modified": time, "name": time} for i in range(first, first + n)]
        return reports(spark, rows)

    root, days = f"{scratch}/small", [f"2024-01-{d:02d} 00:00:00" for d in range(1, 10)]
    merge_batch(spark, root, batch(0, 400, days[0]), "first")
    sizes = []
    for i, day in enumerate(days[1:]):
        merge_batch(spark, root, batch(7 * i, 10, day), f"stream#{i}")
        sizes.append([run["rows"] for run in P.current(spark, root)["runs"]])
    # The large run stays as it is while the small ones grow beside it.
    assert all(s[0] == 400 and len(s) <= 3 for s in sizes)
    names = {r.facility_id: r[FD.NAME] for r in read_latest_table(spark, root).collect()}
    assert len(names) == 400 and names["SW00000"] == days[1] and names["SW00007"] == days[2] and names["SW00399"] == days[0]
    assert merge_batch(spark, root, batch(0, 10, "2025-01-01 00:00:00"), "stream#3") is False
    assert {r[FD.YEAR] for r in read_latest_table(spark, root, {2021}).collect()} == {"2021"}


def test_a_series_of_batches_writes_each_row_once(spark, scratch):
    batches = [(f"b{i}", reports(spark, [{"facility_id": "SW01", "year": "2024", "modified": f"202{i}-01-01 00:00:00", "rec": i}])) for i in range(3)]
    table = merge_batches(spark, f"{scratch}/series", batches)
    assert [run["rows"] for run in P.current(spark, f"{scratch}/series")["runs"]] == [1, 1, 1]
    assert [r[FD.RECYCLED] for r in table.collect()] == [2.0]


def test_a_table_in_one_run_is_read_without_a_shuffle(spark, scratch):
    merge_batch(spark, f"{scratch}/one", reports(spark, [{"facility_id": "SW01", "year": "2024"}] * 3), "first")
    table = read_latest_table(spark, f"{scratch}/one")
    assert "Exchange" not in table._jdf.queryExecution().executedPlan().toString() and table.count() == 1


def test_a_batch_with_derived_figures_is_read_once(spark, scratch):
    def changes(record, rows):
        return {"changes": sorted((r.facility_id, r[FD.RECYCLED], r[COUNTS]) for r in rows.collect())}

    found, read = [], spark.sparkContext.accumulator(0)
    for i, rec in enumerate((1.0, 2.0)):
        rows = reports(spark, [{"facility_id": f"SW{n}", "year": "2024", "modified": f"202{4 + i}-01-01 00:00:00", "rec": rec} for n in range(i, i + 2)])
        counted = rows.rdd.map(lambda r: (read.add(1), r)[1])
        merge_batch(spark, f"{scratch}/once", spark.createDataFrame(counted, rows.schema), f"b{i}", changes, [FD.RECYCLED])
        found.append(P.current(spark, f"{scratch}/once")["changes"])
    assert read.value == 4
    assert found == [[["SW0", 1.0, True], ["SW1", 1.0, True]], [["SW1", 1.0, False], ["SW1", 2.0, True], ["SW2", 2.0, True]]]


def test_replaced_revisions_leave_nothing_in_the_streamed_summary(spark, scratch):
    def arrive(name, rec, time, **more):
        row = {"facility_id": "SW00001", "year": "2023", "modified": time, "msw": 33.3, "rec": rec, "comp": 0, "dig": 0, "land": 0, "Alder_County__c": 70.1, **more}
        raw = reports(spark, [row, row], ("Alder_County__c",))
        raw.write.parquet(f"{scratch}/arrivals/{name}")
        found = county_summary_stream(spark, f"{scratch}/arrivals/*", raw.schema, f"{scratch}/live", f"{scratch}/live-checkpoint").collect()
        return {(r["name"], r.data_year): (r.county_wide_msw_recycled, r.county_wide_msw_recycling_rate) for r in found}

    assert arrive("a", 0.1, "2024-02-01 00:00:00")["Alder County", 2023] == (pytest.approx(0.701 * 0.333 * 0.1), 100.0)
    assert arrive("b", 7.7, "2024-01-01 00:00:00")["Alder County", 2023] == (pytest.approx(0.701 * 0.333 * 0.1), 100.0)  # late and older
    found = arrive("c", 0, "2024-03-01 00:00:00")
    assert found["Alder County", 2023] == found["Statewide", 2023] == (0.0, 0.0)


def test_streaming_restart_gives_latest_revisions_and_county_summary(spark, sample, scratch):
    from tonnage.plans import counties as C

    raw = _raw(spark, sample)
    landing = f"{scratch}/landing"
    cut = F.col(FD.MODIFIED_TEXT) >= F.lit("2022")
    late, early = raw.where(cut), raw.where(~cut | F.col(FD.MODIFIED_TEXT).isNull())
    # Newer revisions arrive first; older ones arrive after a restart and must not win.
    late.coalesce(1).write.parquet(f"{landing}/a")
    table = latest_revision_stream(spark, f"{landing}/*", raw.schema, f"{scratch}/t", f"{scratch}/cp", files_per_batch=1)
    summary = county_summary_stream(spark, f"{landing}/*", raw.schema, f"{scratch}/t2", f"{scratch}/cp2", files_per_batch=1)
    early.coalesce(1).write.parquet(f"{landing}/b")
    table = latest_revision_stream(spark, f"{landing}/*", raw.schema, f"{scratch}/t", f"{scratch}/cp", files_per_batch=1)
    summary = county_summary_stream(spark, f"{landing}/*", raw.schema, f"{scratch}/t2", f"{scratch}/cp2", files_per_batch=1)
    assert_same_rows(table.collect(), R.latest_revisions(raw).collect(), rel=0, label="stream latest")
    expected = C.county_summary(R.latest_revisions(raw, C.county_measures(raw.schema)), raw.schema)
    assert_same_rows(summary.collect(), expected.collect(), rel=1e-9, label="stream summary")


def test_validation_csv_keeps_texts_as_they_are(spark, scratch):
    # Names made up for the test: edge spaces, quotes and a line break.
    names = ["Foo", "Foo ", ' "Foo"', "F\noo, 2"]
    rows = [dict(facility_id="SW01", year=y, name=n, cls="Class 1", msw=50, rec=3) for n in names for y in ("2024", "2025")]
    raw = reports(spark, [dict(r, facility_id=f"SW0{i // 2}") for i, r in enumerate(rows)])
    for _ in range(2):  # one output folder serves many runs
        out = run_validation(spark, raw, RUN_DATE, f"{scratch}/csv")
        assert {r["name"] for r in out["wide"].where("level = 'facility'").collect()} == set(names)


def test_validation_run_writes_dated_csv_with_rate_columns_first(spark, sample, scratch):
    out = run_validation(spark, _raw(spark, sample), RUN_DATE, f"{scratch}/validation")
    assert out["path"].endswith("validation_2026-04-01.csv")
    header = spark.read.option("header", True).csv(out["path"]).columns
    assert header[:8] == [
        "level", "id", "name", "classification",
        "msw_recycling_rate_pct_change", "msw_recycling_rate_2025", "msw_recycling_rate_2024", "msw_recycling_rate_diff",
    ]
    levels = {r["level"] for r in out["wide"].select("level").distinct().collect()}
    assert levels == {"facility", "county", "state"}
    long = out["long"]
    assert long.where("level = 'county' AND name = 'Statewide including out-of-state materials'").count() == 6
    assert long.where("level = 'state'").count() == 6


def test_quarantine_writes_a_committed_table(spark, sample, scratch):
    from tonnage.plans.runs import write_quarantine

    rejected = R.report_rejects(_raw(spark, sample))
    written = write_quarantine(spark, rejected, f"{scratch}/q", "report_rejects")
    record = P.current(spark, f"{scratch}/q/report_rejects")
    assert record["rows"] == rejected.count() == written.count()
    assert_same_rows(written.collect(), rejected.collect(), rel=0, label="quarantine")


def test_one_table_is_published_alone(spark, sample, scratch):
    from tonnage import jobs
    from tonnage.session import PUBLISH_DIR_CONF

    before = spark.conf.get(PUBLISH_DIR_CONF, None)
    spark.conf.set(PUBLISH_DIR_CONF, f"{scratch}/alone")
    try:
        found = {name: job(spark, sample) for name, job in [
            ("materials_recycled", jobs.materials_recycled), ("statewide", jobs.statewide_summary), ("facilities", jobs.facility_layer), ("counties", jobs.county_layer)
        ]}
        first = P.current(spark, f"{scratch}/alone")
        jobs.statewide_summary(spark, sample)
    finally:
        if before is None:
            spark.conf.unset(PUBLISH_DIR_CONF)
        else:
            spark.conf.set(PUBLISH_DIR_CONF, before)
    last = P.current(spark, f"{scratch}/alone")
    assert sorted(last["tables"]) == sorted(found)
    assert {t for t in found if last["tables"][t] != first["tables"][t]} == {"statewide"}
    assert last["rows"] == {"statewide": found["statewide"].count()}
    published = P.read_committed(spark, f"{scratch}/alone", "materials_recycled")
    assert published.columns == ["year_", "material", "amount", "percent_", "SHAPE"] and published.count() == found["materials_recycled"].count()


@pytest.mark.parametrize("job", ["facility_summary", "materials_recycled", "facility_metric_yoy"])
def test_the_export_is_scanned_once_for_its_columns(spark, sample, job, monkeypatch):
    from tonnage import jobs

    monkeypatch.setattr(jobs, "publish_alone", lambda spark, root, name, table: table)
    spark.conf.set("spark.sql.maxMetadataStringLength", 100_000)
    plan = getattr(jobs, job)(spark, sample)._jdf.queryExecution().executedPlan().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    schemas = [line.split("ReadSchema: ")[1] for line in plan.splitlines() if "ReadSchema: " in line]
    # The facility comparison reads the ids of facilities without a year, too.
    assert len(schemas) == (2 if job == "facility_metric_yoy" else 1)
    assert not any("Total_Yard_Trimmings_received_C__c" in s for s in schemas)
