-- Both directory sheets as one typed site table.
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
)
SELECT * FROM sites
