-- Open located sites projected to UTM zone 12 north (transverse Mercator, GRS80).
WITH
hdr AS (
    SELECT sheet, position, col FROM (
        SELECT sheet, position,
               CASE lower(regexp_replace(h2, '[^0-9A-Za-z]', '_', 'g'))
                   WHEN 'longitude_' THEN 'longitude'
                   WHEN 'accept_material_dropped_off_by_the_public' THEN 'accept_material_dropped_off_by_'
                   WHEN 'gallons_of_used_oil_collected_for_recycling_last_year' THEN 'gallons_of_used_oil_collected_f'
                   ELSE lower(regexp_replace(h2, '[^0-9A-Za-z]', '_', 'g')) END AS col
        FROM (SELECT sheet, position, header,
                     CASE WHEN sheet = 'UOCCs' AND h1 = 'Type' THEN 'Class' ELSE h1 END AS h2
              FROM (SELECT *, regexp_replace(header, '\s*[\r\n]+\s*', ' ', 'g') AS h1 FROM sheet_headers))
        WHERE regexp_replace(header, '\s', '', 'g') <> '')
    WHERE NOT starts_with(col, 'tons_of_material_diverted_from_')
),
cells AS (
    SELECT r.row_id, r.sheet, h.col, r.cells[h.position + 1] AS v
    FROM sheet_rows r JOIN hdr h ON r.sheet = h.sheet
),
sites AS (
    SELECT row_id, sheet,
           max(v) FILTER (WHERE col = 'id_') AS id_,
           max(v) FILTER (WHERE col = 'facility_name') AS facility_name,
           max(v) FILTER (WHERE col = 'status') AS status,
           max(v) FILTER (WHERE col = 'class') AS class,
           max(v) FILTER (WHERE col = 'facility_type') AS facility_type,
           max(v) FILTER (WHERE col = 'address') AS address,
           max(v) FILTER (WHERE col = 'city') AS city,
           nullif(TRY_CAST(regexp_replace(replace(max(v) FILTER (WHERE col = 'latitude'), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE), 'NaN'::DOUBLE) AS latitude,
           nullif(TRY_CAST(regexp_replace(replace(max(v) FILTER (WHERE col = 'longitude'), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE), 'NaN'::DOUBLE) AS longitude,
           max(v) FILTER (WHERE col = 'phone_no_') AS phone_no_,
           max(v) FILTER (WHERE col = 'website') AS website,
           max(v) FILTER (WHERE col = 'accept_material_dropped_off_by_') AS accept_material_dropped_off_by_,
           nullif(TRY_CAST(regexp_replace(replace(max(v) FILTER (WHERE col = 'gallons_of_used_oil_collected_f'), ',', ''), '^\s+|\s+$', '', 'g') AS DOUBLE), 'NaN'::DOUBLE) AS gallons_of_used_oil_collected_f,
           max(v) FILTER (WHERE col = 'notes') AS notes
    FROM cells
    GROUP BY row_id, sheet
),
open_sites AS (
    SELECT * FROM sites
    WHERE status IN ('Open', 'OPEN') AND latitude IS NOT NULL AND latitude <> 0
      AND longitude IS NOT NULL AND longitude <> 0
),
conformal AS (
    SELECT row_id, longitude, latitude, valid,
           atan2(t, cos(dlam)) AS xi, atanh(sin(dlam) / sqrt(1 + t * t)) AS eta
    FROM (SELECT *, sinh(atanh(sin(phi)) - 0.08181919104281579 * atanh(0.08181919104281579 * sin(phi))) AS t
          FROM (SELECT row_id, longitude, latitude, radians(latitude) AS phi, radians(longitude + 111.0) AS dlam,
                       coalesce(longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90, FALSE) AS valid
                FROM open_sites))
)
SELECT row_id, longitude, latitude,
       CASE WHEN valid THEN 500000.0 + 6364902.16611274 * (eta + 0.0008377318247285513 * cos(2.0 * xi) * sinh(2.0 * eta) + 7.608527848149476e-07 * cos(4.0 * xi) * sinh(4.0 * eta) + 1.1976455209422675e-09 * cos(6.0 * xi) * sinh(6.0 * eta) + 2.4291706548410134e-12 * cos(8.0 * xi) * sinh(8.0 * eta) + 5.711757817902035e-15 * cos(10.0 * xi) * sinh(10.0 * eta) + 1.4911177751870803e-17 * cos(12.0 * xi) * sinh(12.0 * eta)) END AS x,
       CASE WHEN valid THEN 6364902.16611274 * (xi + 0.0008377318247285513 * sin(2.0 * xi) * cosh(2.0 * eta) + 7.608527848149476e-07 * sin(4.0 * xi) * cosh(4.0 * eta) + 1.1976455209422675e-09 * sin(6.0 * xi) * cosh(6.0 * eta) + 2.4291706548410134e-12 * sin(8.0 * xi) * cosh(8.0 * eta) + 5.711757817902035e-15 * sin(10.0 * xi) * cosh(10.0 * eta) + 1.4911177751870803e-17 * sin(12.0 * xi) * cosh(12.0 * eta)) END AS y,
       26912 AS srid
FROM conformal
