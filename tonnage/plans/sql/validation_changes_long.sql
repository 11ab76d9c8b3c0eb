-- All comparisons of 2025 with 2024 in one long table: facility, county and state levels.
WITH
accepted AS (
    -- Accepted revisions: exact status and record type; NaN measures read as null.
    SELECT
        Id,
        Facility__r.Solid_Waste_Facility_ID_Number__c AS facility_id,
        Facility_Name__c,
        Calendar_Year__c,
        Classifications__c,
        Are_materials_accepted_for_drop_off__c,
        Facility_Phone_Number__c,
        Facility_Website__c,
        CASE WHEN regexp_full_match(LastModifiedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+0000)?')
                OR regexp_full_match(LastModifiedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(replace(regexp_replace(LastModifiedDate, '\+0000$', ''), 'T', ' ') AS TIMESTAMP)
        END AS modified,
        nullif(COLUMNS('^(Municipal_|Out_of_State|Annual_Recycling|Combined_|Total_)|_County'), 'NaN'::DOUBLE)
    FROM facility_reports
    WHERE Status__c = 'Submitted' AND RecordType.Name = 'Annual Report'
),
latest AS (
    -- Latest revision per (facility_id, year text): a null time ranks first, ties by Id.
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY facility_id, Calendar_Year__c
            ORDER BY modified IS NULL DESC, modified DESC, Id DESC) AS rn
        FROM accepted)
    WHERE rn = 1
),
dated AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(Calendar_Year__c, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(regexp_replace(Calendar_Year__c, '^\s+|\s+$', '', 'g') AS INTEGER), -1) ELSE -1 END AS data_year
    FROM latest
    WHERE Calendar_Year__c IS NOT NULL
),
share_rows AS (
    UNPIVOT (
        SELECT Calendar_Year__c, data_year,
               Municipal_Solid_Waste__c AS msw,
               Combined_Total_of_Material_Recycled__c AS rec,
               Total_Materials_sent_to_composting__c AS comp,
               Total_Material_managed_by_ADC__c AS dig,
               Municipal_Waste_In_State_in_Tons__c AS land,
               coalesce(COLUMNS('_County|^Out_of_State__c$'), 'NaN'::DOUBLE)
        FROM dated)
    ON COLUMNS('_County|^Out_of_State__c$') INTO NAME share_col VALUE share_value
),
products AS (
    SELECT Calendar_Year__c, data_year, share_col,
           CASE WHEN isnan(share_value) THEN NULL ELSE share_value / 100.0 END AS s,
           msw / 100.0 AS m, rec, comp, dig, land
    FROM share_rows
),
allocation AS (
    SELECT replace(replace(share_col, '__c', ''), '_', ' ') AS name, data_year,
           coalesce(sum(s * m * rec), 0.0) AS county_wide_msw_recycled,
           coalesce(sum(s * m * comp), 0.0) AS county_wide_msw_composted,
           coalesce(sum(s * m * dig), 0.0) AS county_wide_msw_digested,
           coalesce(sum(s * land), 0.0) AS county_wide_msw_landfilled,
           Calendar_Year__c
    FROM products
    GROUP BY Calendar_Year__c, data_year, share_col
),
statewide_rows AS (
    SELECT 'Statewide' AS name, data_year,
           coalesce(sum(s * m * rec), 0.0),
           coalesce(sum(s * m * comp), 0.0),
           coalesce(sum(s * m * dig), 0.0),
           coalesce(sum(s * land), 0.0),
           Calendar_Year__c
    FROM products
    GROUP BY Calendar_Year__c, data_year
),
summary_tons AS (
    SELECT * FROM allocation UNION ALL SELECT * FROM statewide_rows
),
county_summary AS (
    SELECT name, data_year, county_wide_msw_recycled, county_wide_msw_composted, county_wide_msw_digested,
           county_wide_msw_landfilled, diverted AS county_wide_msw_diverted_total,
           CASE WHEN (diverted) IS NULL OR (diverted + county_wide_msw_landfilled) IS NULL THEN NULL WHEN (diverted + county_wide_msw_landfilled) <> 0 THEN (diverted) / (diverted + county_wide_msw_landfilled) WHEN (diverted) > 0 THEN 'inf'::DOUBLE WHEN (diverted) < 0 THEN -'inf'::DOUBLE ELSE 0.0 END * 100 AS county_wide_msw_recycling_rate,
           Calendar_Year__c
    FROM (SELECT *, county_wide_msw_recycled + county_wide_msw_composted + county_wide_msw_digested AS diverted
          FROM summary_tons)
),
statewide_sums AS (
    SELECT data_year,
           coalesce(sum(county_wide_msw_recycled), 0.0) AS statewide_msw_recycled,
           coalesce(sum(county_wide_msw_composted), 0.0) AS statewide_msw_composted,
           coalesce(sum(county_wide_msw_digested), 0.0) AS statewide_msw_digested,
           coalesce(sum(county_wide_msw_landfilled), 0.0) AS statewide_msw_landfilled
    FROM county_summary
    WHERE name NOT IN ('Out of State', 'Statewide')
    GROUP BY data_year
),
statewide_metrics AS (
    SELECT *, diverted AS statewide_msw_diverted_total,
           CASE WHEN (diverted) IS NULL OR (diverted + statewide_msw_landfilled) IS NULL THEN NULL WHEN (diverted + statewide_msw_landfilled) <> 0 THEN (diverted) / (diverted + statewide_msw_landfilled) WHEN (diverted) > 0 THEN 'inf'::DOUBLE WHEN (diverted) < 0 THEN -'inf'::DOUBLE ELSE NULL END * 100 AS statewide_msw_recycling_rate
    FROM (SELECT *, statewide_msw_recycled + statewide_msw_composted + statewide_msw_digested AS diverted
          FROM statewide_sums)
),
pooled AS (
    SELECT *, diverted AS county_wide_msw_diverted_total,
           CASE WHEN (diverted) IS NULL OR (diverted + county_wide_msw_landfilled) IS NULL THEN NULL WHEN (diverted + county_wide_msw_landfilled) <> 0 THEN (diverted) / (diverted + county_wide_msw_landfilled) WHEN (diverted) > 0 THEN 'inf'::DOUBLE WHEN (diverted) < 0 THEN -'inf'::DOUBLE ELSE 0.0 END * 100 AS county_wide_msw_recycling_rate
    FROM (SELECT name, data_year,
                 sum(county_wide_msw_recycled) AS county_wide_msw_recycled,
                 sum(county_wide_msw_composted) AS county_wide_msw_composted,
                 sum(county_wide_msw_digested) AS county_wide_msw_digested,
                 sum(county_wide_msw_landfilled) AS county_wide_msw_landfilled,
                 sum(county_wide_msw_recycled) + sum(county_wide_msw_composted) + sum(county_wide_msw_digested) AS diverted
          FROM county_summary WHERE data_year IN (2024, 2025) GROUP BY name, data_year)
),
kept AS (
    SELECT * FROM latest
    WHERE facility_id IS NOT DISTINCT FROM facility_id
      AND NOT EXISTS (SELECT 1 FROM latest b WHERE b.Calendar_Year__c IS NULL
                      AND b.facility_id IS NOT DISTINCT FROM latest.facility_id)
),
kept_dated AS (
    SELECT *, CASE WHEN regexp_full_match(regexp_replace(Calendar_Year__c, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN coalesce(TRY_CAST(regexp_replace(Calendar_Year__c, '^\s+|\s+$', '', 'g') AS INTEGER), -1) ELSE -1 END AS data_year FROM kept WHERE Calendar_Year__c IS NOT NULL
),
fac_rows AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT facility_id AS id, Facility_Name__c AS name, Classifications__c AS classification, data_year,
               rec AS msw_recycled, comp AS msw_composted, dig AS msw_digested, land AS msw_landfilled,
               CASE WHEN (rec + comp + dig) IS NULL OR (rec + comp + dig + land) IS NULL THEN NULL WHEN (rec + comp + dig + land) <> 0 THEN (rec + comp + dig) / (rec + comp + dig + land) WHEN (rec + comp + dig) > 0 THEN 'inf'::DOUBLE WHEN (rec + comp + dig) < 0 THEN -'inf'::DOUBLE ELSE NULL END * 100 AS msw_recycling_rate,
               Municipal_Solid_Waste__c AS percent_msw,
               COLUMNS('_County__c$'),
               row_number() OVER (PARTITION BY facility_id, data_year
                                  ORDER BY modified IS NULL DESC, modified DESC, Id DESC) AS rn
        FROM (SELECT *, Municipal_Solid_Waste__c / 100.0 * Combined_Total_of_Material_Recycled__c AS rec,
                     Municipal_Solid_Waste__c / 100.0 * Total_Materials_sent_to_composting__c AS comp,
                     Municipal_Solid_Waste__c / 100.0 * Total_Material_managed_by_ADC__c AS dig,
                     Municipal_Waste_In_State_in_Tons__c AS land
              FROM kept_dated WHERE data_year IN (2024, 2025)))
    WHERE rn = 1
),
fac_long AS (
    SELECT id, name, classification, regexp_replace(metric, '__c$', '') AS metric,
           CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) IS NULL OR (prev) IS NULL THEN NULL WHEN (prev) <> 0 THEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) / (prev) WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) IS NULL OR (prev) IS NULL THEN NULL WHEN (prev) <> 0 THEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) / (prev) WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS pct_change,
           cur AS current, prev AS previous,
           CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END AS diff
    FROM (SELECT id, name, classification, metric,
                 max(CASE WHEN data_year = 2025 THEN v END) AS cur,
                 max(CASE WHEN data_year = 2024 THEN v END) AS prev
          FROM (SELECT id, name, classification, data_year, metric, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
                FROM (UNPIVOT (SELECT id, name, classification, data_year, coalesce(COLUMNS(lambda c: c IN ('msw_recycled', 'msw_composted', 'msw_digested', 'msw_landfilled', 'msw_recycling_rate', 'percent_msw') OR c LIKE '%\_County\_\_c' ESCAPE '\'), 'NaN'::DOUBLE) FROM fac_rows)
                      ON COLUMNS(lambda c: c IN ('msw_recycled', 'msw_composted', 'msw_digested', 'msw_landfilled', 'msw_recycling_rate', 'percent_msw') OR c LIKE '%\_County\_\_c' ESCAPE '\') INTO NAME metric VALUE v))
          WHERE data_year IN (2024, 2025)
          GROUP BY id, name, classification, metric)
),
county_long AS (
    SELECT name, replace(metric, 'county_wide_', '') AS metric,
           CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) IS NULL OR (prev) IS NULL THEN NULL WHEN (prev) <> 0 THEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) / (prev) WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) IS NULL OR (prev) IS NULL THEN NULL WHEN (prev) <> 0 THEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) / (prev) WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS pct_change,
           cur AS current, prev AS previous,
           CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END AS diff
    FROM (SELECT name, metric,
                 max(CASE WHEN data_year = 2025 THEN v END) AS cur,
                 max(CASE WHEN data_year = 2024 THEN v END) AS prev
          FROM (SELECT name, data_year, metric, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
                FROM (UNPIVOT (SELECT name, data_year, coalesce(COLUMNS(lambda c: c LIKE 'county\_wide\_msw\_%' ESCAPE '\'), 'NaN'::DOUBLE) FROM pooled)
                      ON COLUMNS(lambda c: c LIKE 'county\_wide\_msw\_%' ESCAPE '\') INTO NAME metric VALUE v))
          WHERE data_year IN (2024, 2025)
          GROUP BY name, metric)
),
state_long AS (
    SELECT name, replace(metric, 'statewide_', '') AS metric,
           CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) IS NULL OR (prev) IS NULL THEN NULL WHEN (prev) <> 0 THEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) / (prev) WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) IS NULL OR (prev) IS NULL THEN NULL WHEN (prev) <> 0 THEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) / (prev) WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS pct_change,
           cur AS current, prev AS previous,
           CASE WHEN isnan(cur - prev) THEN NULL ELSE cur - prev END AS diff
    FROM (SELECT name, metric,
                 max(CASE WHEN data_year = 2025 THEN v END) AS cur,
                 max(CASE WHEN data_year = 2024 THEN v END) AS prev
          FROM (SELECT name, data_year, metric, CASE WHEN isnan(v) THEN NULL ELSE v END AS v
                FROM (UNPIVOT (SELECT name, data_year, coalesce(COLUMNS(lambda c: c LIKE 'statewide\_msw\_%' ESCAPE '\'), 'NaN'::DOUBLE) FROM (SELECT 'Statewide' AS name, * EXCLUDE (diverted) FROM statewide_metrics))
                      ON COLUMNS(lambda c: c LIKE 'statewide\_msw\_%' ESCAPE '\') INTO NAME metric VALUE v))
          WHERE data_year IN (2024, 2025)
          GROUP BY name, metric)
)
SELECT 'facility' AS level, id, name, classification,
       CASE WHEN metric LIKE '%\_County' ESCAPE '\' THEN regexp_replace(metric, '[_c]+$', '') ELSE metric END AS metric,
       pct_change, current, previous, diff
FROM fac_long
UNION ALL
SELECT 'county', NULL, CASE WHEN name = 'Statewide' THEN 'Statewide including out-of-state materials' ELSE name END,
       NULL, metric, pct_change, current, previous, diff
FROM county_long
UNION ALL
SELECT 'state', NULL, name, NULL, metric, pct_change, current, previous, diff
FROM state_long
