"""Directory sheets from CSV files and boundary layers from GeoJSON lines, all made up for the tests."""

from __future__ import annotations

import pytest

from tonnage.sources.boundaries import shapes_from_geojson
from tonnage.sources.directory import sites_from_csv


def _write(path, text: str) -> None:
    path.parent.mkdir(exist_ok=True)
    path.write_bytes(text.encode())


def test_cells_are_found_by_the_header_of_their_own_file(spark, tmp_path):
    _write(tmp_path / "main" / "a.csv", '"ID#","Facility\nName",,Latitude,"Notes"\nSW1," Yard, ""North"" \\ ",x,40.5,"two\r\nlines"\n,,,,\nSW1,"",,n/a,\n')
    _write(tmp_path / "main" / "b.csv", "Notes,Latitude,ID#,Facility Name\nlast,41,SW2,Étage\nshort\n")
    _write(tmp_path / "oil" / "a.csv", "Type,ID#\nPublic,U1\n")
    got = sites_from_csv(spark, {"Facilities": str(tmp_path / "main"), "UOCCs": str(tmp_path / "oil")})
    rows = [(r.sheet, r.id_, r.facility_name, r["class"], r.latitude, r.notes) for r in got.collect()]
    ids = [c for c in got.columns if c.startswith("id_")]
    assert ids == ["id_"]
    assert sorted(rows, key=str) == sorted(
        [
            ("Facilities", "SW1", ' Yard, "North" \\ ', None, 40.5, "two\r\nlines"),
            ("Facilities", None, None, None, None, None),
            ("Facilities", "SW1", None, None, None, None),
            ("Facilities", "SW2", "Étage", None, 41.0, "last"),
            ("Facilities", None, None, None, None, "short"),
            ("UOCCs", "U1", None, "Public", None, None),
        ],
        key=str,
    )


def test_polygons_and_multi_polygons_become_rings(spark, tmp_path):
    ring, hole, far = ([[x + d, 40.1] for d in (0, 0.1, 0.30000000000000004, 0)] for x in (-111, -110, -100))
    lines = [
        f'{{"type":"Feature","properties":{{"objectid":1,"name":"Älder","more":2}},"geometry":{{"type":"Polygon","coordinates":[{ring},{hole}]}}}}',
        f'{{"geometry":{{"coordinates":[[{ring},{hole}],[{far}]],"type":"MultiPolygon"}},"properties":{{"name":null,"objectid":2}},"type":"Feature"}}',
        '{"type":"Feature","properties":{"objectid":3,"name":"none"},"geometry":null}',
    ]
    _write(tmp_path / "a.json", "\n".join(lines))
    rows = shapes_from_geojson(spark, str(tmp_path / "a.json"), 4326).orderBy("objectid").collect()
    got = [(r.name, r.SHAPE and [[[p.x, p.y] for p in x] for x in r.SHAPE.rings], r.SHAPE and r.SHAPE.srid) for r in rows]
    assert got == [("Älder", [ring, hole], 4326), (None, [ring, hole, far], 4326), ("none", None, None)]

    _write(tmp_path / "b.json", '{"properties":{"objectid":1},"geometry":{"type":"Point","coordinates":[1,2]}}')
    with pytest.raises(Exception, match="not a polygon: Point"):
        shapes_from_geojson(spark, str(tmp_path / "b.json"), 4326).collect()
