"""Directory sheets, site filtering, overlay and the facility layer on made-up sheet lines."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tonnage.plans import directory as D
from tonnage.sources.directory import directory_sites

# Made-up headers with the irregularities real sheets have: a blank header, a header with
# line breaks, a trailing space, and the used-oil sheet's 'Type' for 'Class'.
HEADERS = [
    ("Facilities", ["ID#", "Facility Name", "Status", "Class", "Facility Type", "Latitude", "Longitude ",
                    "Phone No.", "Website", "Accept Material\n Dropped \n Off by the Public",
                    "Tons of Material Diverted from Landfills Last Year", "", "Notes"]),
    ("UOCCs", ["ID#", "Facility Name", "Status", "Type", "Facility Type", "Latitude", "Longitude ",
               "Phone No.", "Website", "Accept Material\n Dropped \n Off by the Public",
               "Gallons of Used Oil Collected for Recycling Last Year"]),
]


def _headers(spark):
    rows, i = [], 0
    for sheet, names in HEADERS:
        for pos, h in enumerate(names):
            i += 1
            rows.append((i, sheet, pos, h))
    return spark.createDataFrame(rows, "header_id long, sheet string, position int, header string")


def _lines(spark, lines):
    return spark.createDataFrame(
        [(i + 1, s, i + 1, cells) for i, (s, cells) in enumerate(lines)],
        "row_id long, sheet string, row_no long, cells array<string>",
    )


LINES = [
    ("Facilities", ["123", "Alpha Yard", "Open", "Recycling", "Recycling Facility - MRF", "40.5", "-111.5", "555-0100",
                    "a.example.org", "Yes", "1,255", "x", "Call ahead"]),
    ("Facilities", [" 124", "Beta", "open", "Compost", "Compost Facility", "N/A", "-111.2"]),
    ("UOCCs", ["500151", "Gamma", "OPEN", "DIY", "Used Oil Collection Center", " 39.1 ", "0", "", "", "No", "approx 300"]),
    ("UOCCs", ["500152", "Delta", "Open", "DIY", "Used Oil Collection Center", "38.0", "-110.0", "", "", "No", "1,200"]),
]


def test_headers_are_normalized_and_cells_typed(spark):
    sites = directory_sites(spark, _lines(spark, LINES), _headers(spark))
    assert sites.columns == [
        "row_id", "sheet", "id_", "facility_name", "status", "class", "facility_type", "latitude", "longitude",
        "phone_no_", "website", "accept_material_dropped_off_by_", "gallons_of_used_oil_collected_f", "notes",
    ]
    rows = {r["row_id"]: r for r in sites.collect()}
    assert rows[1]["notes"] == "Call ahead" and rows[1]["gallons_of_used_oil_collected_f"] is None
    assert rows[2]["id_"] == " 124" and rows[2]["latitude"] is None and rows[2]["website"] is None
    assert rows[3]["class"] == "DIY" and rows[3]["latitude"] == 39.1 and rows[3]["gallons_of_used_oil_collected_f"] is None
    assert rows[4]["gallons_of_used_oil_collected_f"] == 1200


def test_open_located_sites_and_rejects(spark):
    sites = directory_sites(spark, _lines(spark, LINES), _headers(spark))
    open_sites = D.open_located_sites(sites)
    assert sorted(r["row_id"] for r in open_sites.collect()) == [1, 4]
    placed = open_sites.withColumn("county_name", F.when(F.col("row_id") == 1, F.lit("Alder")))
    rejects = {r["row_id"]: r["reasons"] for r in D.directory_rejects(sites, placed).collect()}
    assert rejects == {2: ["no_coordinates", "not_open"], 3: ["zero_coordinates"], 4: ["no_county"]}


def test_overlay_prefers_non_null_report_values_and_skips_conflicts(spark):
    sited = spark.createDataFrame(
        [(1, "1", "Sheet A", "555-1", "a.org", "Yes", "Recycling Facility - MRF", 1.0, 2.0),
         (2, "2", "Sheet B", "555-2", "b.org", "No", "Landfill", 1.0, 2.0),
         (3, "3", "Sheet C", "555-3", "c.org", "No", "Landfill", 1.0, 2.0),
         (4, None, "Sheet D", "555-4", "d.org", "No", "Landfill", 1.0, 2.0)],
        "row_id long, id_ string, facility_name string, phone_no_ string, website string, "
        "accept_material_dropped_off_by_ string, facility_type string, latitude double, longitude double",
    )
    summary = spark.createDataFrame(
        [(2025, "1", 10.0, 5.0, None, "", "new.org", "Report A"),
         (2025, "2", 20.0, None, "Yes", "555-9", None, "Report B"),
         (2025, "2", 30.0, None, "No", "555-8", None, "Report B2"),
         (2024, "3", 40.0, None, "Yes", "555-7", "old.org", "Old")],
        "data_year int, id_ string, tons_of_material_diverted_from_ double, tons_recycled_at_recycle_fac double, "
        "accept_material_dropped_off_by_ string, phone_no_ string, website string, facility_name string",
    )
    overlaid, conflicts = D.directory_tonnage_overlay(sited, summary, 2025)
    rows = sorted(overlaid.collect(), key=lambda r: (r["row_id"], r["tons_of_material_diverted_from_"] or 0))
    by_id = [(r["row_id"], r["facility_name"], r["phone_no_"], r["website"], r["tons_of_material_diverted_from_"]) for r in rows]
    assert by_id == [
        (1, "Report A", "", "new.org", 10.0),
        (2, "Sheet B", "555-2", "b.org", 20.0),
        (2, "Sheet B", "555-2", "b.org", 30.0),
        (3, "Sheet C", "555-3", "c.org", None),
        (4, "Sheet D", "555-4", "d.org", None),
    ]
    assert [r["id_"] for r in conflicts.collect()] == ["2"]
    layer = D.facility_layer(overlaid, ["id_", "facility_name", "latitude", "longitude", "county_name", "type_filter", "SHAPE"], dt.date(2026, 4, 1))
    first = sorted(layer.collect(), key=lambda r: r["id_"] or "")[1]
    assert layer.columns == ["id_", "facility_name", "latitude", "longitude", "type_filter", "last_updated", "SHAPE"]
    assert first["type_filter"] == "Recycling Facility"
    assert (first["SHAPE"]["x"], first["SHAPE"]["y"], first["SHAPE"]["srid"]) == (2.0, 1.0, 4326)
    assert first["last_updated"] == dt.datetime(2026, 4, 1)


def test_mismatch_lists_each_side(spark):
    sites = spark.createDataFrame([(1, "1"), (2, "1"), (3, "2"), (4, None)], "row_id long, id_ string")
    summary = spark.createDataFrame([(2025, "2"), (2025, "3"), (2024, "1")], "data_year int, id_ string")
    got = sorted((r["id_"], r["side"], r["n"]) for r in D.directory_report_mismatch(sites, summary, 2025).collect())
    assert got == [("1", "site_only", 2), ("3", "report_only", 1)]
