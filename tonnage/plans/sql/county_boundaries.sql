-- Both boundary layers' shapes with ring and vertex counts and closure.
SELECT 'lookup' AS layer, objectid, NAME AS name, SHAPE.srid AS srid,
       CAST(len(SHAPE.rings) AS INTEGER) AS n_rings,
       CAST(coalesce(list_sum(list_transform(SHAPE.rings, lambda r: len(r))), 0) AS INTEGER) AS n_vertices,
       coalesce(list_bool_and(list_transform(SHAPE.rings, lambda r: len(r) >= 4 AND r[1].x = r[-1].x AND r[1].y = r[-1].y)), TRUE) AS closed
FROM county_lookup
UNION ALL
SELECT 'display' AS layer, objectid, name AS name, SHAPE.srid AS srid,
       CAST(len(SHAPE.rings) AS INTEGER) AS n_rings,
       CAST(coalesce(list_sum(list_transform(SHAPE.rings, lambda r: len(r))), 0) AS INTEGER) AS n_vertices,
       coalesce(list_bool_and(list_transform(SHAPE.rings, lambda r: len(r) >= 4 AND r[1].x = r[-1].x AND r[1].y = r[-1].y)), TRUE) AS closed
FROM county_display
