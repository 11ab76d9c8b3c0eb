-- In-state statewide comparison of 2025 with 2024 as one row.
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
)
SELECT name,
       CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(c_statewide_msw_recycled - p_statewide_msw_recycled) THEN NULL ELSE c_statewide_msw_recycled - p_statewide_msw_recycled END) IS NULL OR (p_statewide_msw_recycled) IS NULL THEN NULL WHEN (p_statewide_msw_recycled) <> 0 THEN (CASE WHEN isnan(c_statewide_msw_recycled - p_statewide_msw_recycled) THEN NULL ELSE c_statewide_msw_recycled - p_statewide_msw_recycled END) / (p_statewide_msw_recycled) WHEN (CASE WHEN isnan(c_statewide_msw_recycled - p_statewide_msw_recycled) THEN NULL ELSE c_statewide_msw_recycled - p_statewide_msw_recycled END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_statewide_msw_recycled - p_statewide_msw_recycled) THEN NULL ELSE c_statewide_msw_recycled - p_statewide_msw_recycled END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(c_statewide_msw_recycled - p_statewide_msw_recycled) THEN NULL ELSE c_statewide_msw_recycled - p_statewide_msw_recycled END) IS NULL OR (p_statewide_msw_recycled) IS NULL THEN NULL WHEN (p_statewide_msw_recycled) <> 0 THEN (CASE WHEN isnan(c_statewide_msw_recycled - p_statewide_msw_recycled) THEN NULL ELSE c_statewide_msw_recycled - p_statewide_msw_recycled END) / (p_statewide_msw_recycled) WHEN (CASE WHEN isnan(c_statewide_msw_recycled - p_statewide_msw_recycled) THEN NULL ELSE c_statewide_msw_recycled - p_statewide_msw_recycled END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_statewide_msw_recycled - p_statewide_msw_recycled) THEN NULL ELSE c_statewide_msw_recycled - p_statewide_msw_recycled END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS statewide_msw_recycled_pct_change, c_statewide_msw_recycled AS statewide_msw_recycled_2025, p_statewide_msw_recycled AS statewide_msw_recycled_2024, CASE WHEN isnan(c_statewide_msw_recycled - p_statewide_msw_recycled) THEN NULL ELSE c_statewide_msw_recycled - p_statewide_msw_recycled END AS statewide_msw_recycled_diff,
       CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(c_statewide_msw_composted - p_statewide_msw_composted) THEN NULL ELSE c_statewide_msw_composted - p_statewide_msw_composted END) IS NULL OR (p_statewide_msw_composted) IS NULL THEN NULL WHEN (p_statewide_msw_composted) <> 0 THEN (CASE WHEN isnan(c_statewide_msw_composted - p_statewide_msw_composted) THEN NULL ELSE c_statewide_msw_composted - p_statewide_msw_composted END) / (p_statewide_msw_composted) WHEN (CASE WHEN isnan(c_statewide_msw_composted - p_statewide_msw_composted) THEN NULL ELSE c_statewide_msw_composted - p_statewide_msw_composted END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_statewide_msw_composted - p_statewide_msw_composted) THEN NULL ELSE c_statewide_msw_composted - p_statewide_msw_composted END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(c_statewide_msw_composted - p_statewide_msw_composted) THEN NULL ELSE c_statewide_msw_composted - p_statewide_msw_composted END) IS NULL OR (p_statewide_msw_composted) IS NULL THEN NULL WHEN (p_statewide_msw_composted) <> 0 THEN (CASE WHEN isnan(c_statewide_msw_composted - p_statewide_msw_composted) THEN NULL ELSE c_statewide_msw_composted - p_statewide_msw_composted END) / (p_statewide_msw_composted) WHEN (CASE WHEN isnan(c_statewide_msw_composted - p_statewide_msw_composted) THEN NULL ELSE c_statewide_msw_composted - p_statewide_msw_composted END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_statewide_msw_composted - p_statewide_msw_composted) THEN NULL ELSE c_statewide_msw_composted - p_statewide_msw_composted END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS statewide_msw_composted_pct_change, c_statewide_msw_composted AS statewide_msw_composted_2025, p_statewide_msw_composted AS statewide_msw_composted_2024, CASE WHEN isnan(c_statewide_msw_composted - p_statewide_msw_composted) THEN NULL ELSE c_statewide_msw_composted - p_statewide_msw_composted END AS statewide_msw_composted_diff,
       CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(c_statewide_msw_digested - p_statewide_msw_digested) THEN NULL ELSE c_statewide_msw_digested - p_statewide_msw_digested END) IS NULL OR (p_statewide_msw_digested) IS NULL THEN NULL WHEN (p_statewide_msw_digested) <> 0 THEN (CASE WHEN isnan(c_statewide_msw_digested - p_statewide_msw_digested) THEN NULL ELSE c_statewide_msw_digested - p_statewide_msw_digested END) / (p_statewide_msw_digested) WHEN (CASE WHEN isnan(c_statewide_msw_digested - p_statewide_msw_digested) THEN NULL ELSE c_statewide_msw_digested - p_statewide_msw_digested END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_statewide_msw_digested - p_statewide_msw_digested) THEN NULL ELSE c_statewide_msw_digested - p_statewide_msw_digested END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(c_statewide_msw_digested - p_statewide_msw_digested) THEN NULL ELSE c_statewide_msw_digested - p_statewide_msw_digested END) IS NULL OR (p_statewide_msw_digested) IS NULL THEN NULL WHEN (p_statewide_msw_digested) <> 0 THEN (CASE WHEN isnan(c_statewide_msw_digested - p_statewide_msw_digested) THEN NULL ELSE c_statewide_msw_digested - p_statewide_msw_digested END) / (p_statewide_msw_digested) WHEN (CASE WHEN isnan(c_statewide_msw_digested - p_statewide_msw_digested) THEN NULL ELSE c_statewide_msw_digested - p_statewide_msw_digested END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_statewide_msw_digested - p_statewide_msw_digested) THEN NULL ELSE c_statewide_msw_digested - p_statewide_msw_digested END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS statewide_msw_digested_pct_change, c_statewide_msw_digested AS statewide_msw_digested_2025, p_statewide_msw_digested AS statewide_msw_digested_2024, CASE WHEN isnan(c_statewide_msw_digested - p_statewide_msw_digested) THEN NULL ELSE c_statewide_msw_digested - p_statewide_msw_digested END AS statewide_msw_digested_diff,
       CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(c_statewide_msw_landfilled - p_statewide_msw_landfilled) THEN NULL ELSE c_statewide_msw_landfilled - p_statewide_msw_landfilled END) IS NULL OR (p_statewide_msw_landfilled) IS NULL THEN NULL WHEN (p_statewide_msw_landfilled) <> 0 THEN (CASE WHEN isnan(c_statewide_msw_landfilled - p_statewide_msw_landfilled) THEN NULL ELSE c_statewide_msw_landfilled - p_statewide_msw_landfilled END) / (p_statewide_msw_landfilled) WHEN (CASE WHEN isnan(c_statewide_msw_landfilled - p_statewide_msw_landfilled) THEN NULL ELSE c_statewide_msw_landfilled - p_statewide_msw_landfilled END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_statewide_msw_landfilled - p_statewide_msw_landfilled) THEN NULL ELSE c_statewide_msw_landfilled - p_statewide_msw_landfilled END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(c_statewide_msw_landfilled - p_statewide_msw_landfilled) THEN NULL ELSE c_statewide_msw_landfilled - p_statewide_msw_landfilled END) IS NULL OR (p_statewide_msw_landfilled) IS NULL THEN NULL WHEN (p_statewide_msw_landfilled) <> 0 THEN (CASE WHEN isnan(c_statewide_msw_landfilled - p_statewide_msw_landfilled) THEN NULL ELSE c_statewide_msw_landfilled - p_statewide_msw_landfilled END) / (p_statewide_msw_landfilled) WHEN (CASE WHEN isnan(c_statewide_msw_landfilled - p_statewide_msw_landfilled) THEN NULL ELSE c_statewide_msw_landfilled - p_statewide_msw_landfilled END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_statewide_msw_landfilled - p_statewide_msw_landfilled) THEN NULL ELSE c_statewide_msw_landfilled - p_statewide_msw_landfilled END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS statewide_msw_landfilled_pct_change, c_statewide_msw_landfilled AS statewide_msw_landfilled_2025, p_statewide_msw_landfilled AS statewide_msw_landfilled_2024, CASE WHEN isnan(c_statewide_msw_landfilled - p_statewide_msw_landfilled) THEN NULL ELSE c_statewide_msw_landfilled - p_statewide_msw_landfilled END AS statewide_msw_landfilled_diff,
       CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(c_statewide_msw_diverted_total - p_statewide_msw_diverted_total) THEN NULL ELSE c_statewide_msw_diverted_total - p_statewide_msw_diverted_total END) IS NULL OR (p_statewide_msw_diverted_total) IS NULL THEN NULL WHEN (p_statewide_msw_diverted_total) <> 0 THEN (CASE WHEN isnan(c_statewide_msw_diverted_total - p_statewide_msw_diverted_total) THEN NULL ELSE c_statewide_msw_diverted_total - p_statewide_msw_diverted_total END) / (p_statewide_msw_diverted_total) WHEN (CASE WHEN isnan(c_statewide_msw_diverted_total - p_statewide_msw_diverted_total) THEN NULL ELSE c_statewide_msw_diverted_total - p_statewide_msw_diverted_total END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_statewide_msw_diverted_total - p_statewide_msw_diverted_total) THEN NULL ELSE c_statewide_msw_diverted_total - p_statewide_msw_diverted_total END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(c_statewide_msw_diverted_total - p_statewide_msw_diverted_total) THEN NULL ELSE c_statewide_msw_diverted_total - p_statewide_msw_diverted_total END) IS NULL OR (p_statewide_msw_diverted_total) IS NULL THEN NULL WHEN (p_statewide_msw_diverted_total) <> 0 THEN (CASE WHEN isnan(c_statewide_msw_diverted_total - p_statewide_msw_diverted_total) THEN NULL ELSE c_statewide_msw_diverted_total - p_statewide_msw_diverted_total END) / (p_statewide_msw_diverted_total) WHEN (CASE WHEN isnan(c_statewide_msw_diverted_total - p_statewide_msw_diverted_total) THEN NULL ELSE c_statewide_msw_diverted_total - p_statewide_msw_diverted_total END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_statewide_msw_diverted_total - p_statewide_msw_diverted_total) THEN NULL ELSE c_statewide_msw_diverted_total - p_statewide_msw_diverted_total END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS statewide_msw_diverted_total_pct_change, c_statewide_msw_diverted_total AS statewide_msw_diverted_total_2025, p_statewide_msw_diverted_total AS statewide_msw_diverted_total_2024, CASE WHEN isnan(c_statewide_msw_diverted_total - p_statewide_msw_diverted_total) THEN NULL ELSE c_statewide_msw_diverted_total - p_statewide_msw_diverted_total END AS statewide_msw_diverted_total_diff,
       CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate) THEN NULL ELSE c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate END) IS NULL OR (p_statewide_msw_recycling_rate) IS NULL THEN NULL WHEN (p_statewide_msw_recycling_rate) <> 0 THEN (CASE WHEN isnan(c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate) THEN NULL ELSE c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate END) / (p_statewide_msw_recycling_rate) WHEN (CASE WHEN isnan(c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate) THEN NULL ELSE c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate) THEN NULL ELSE c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate) THEN NULL ELSE c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate END) IS NULL OR (p_statewide_msw_recycling_rate) IS NULL THEN NULL WHEN (p_statewide_msw_recycling_rate) <> 0 THEN (CASE WHEN isnan(c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate) THEN NULL ELSE c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate END) / (p_statewide_msw_recycling_rate) WHEN (CASE WHEN isnan(c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate) THEN NULL ELSE c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate) THEN NULL ELSE c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS statewide_msw_recycling_rate_pct_change, c_statewide_msw_recycling_rate AS statewide_msw_recycling_rate_2025, p_statewide_msw_recycling_rate AS statewide_msw_recycling_rate_2024, CASE WHEN isnan(c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate) THEN NULL ELSE c_statewide_msw_recycling_rate - p_statewide_msw_recycling_rate END AS statewide_msw_recycling_rate_diff
FROM (SELECT name,
           max(CASE WHEN data_year = 2025 THEN statewide_msw_recycled END) AS c_statewide_msw_recycled, max(CASE WHEN data_year = 2024 THEN statewide_msw_recycled END) AS p_statewide_msw_recycled,
           max(CASE WHEN data_year = 2025 THEN statewide_msw_composted END) AS c_statewide_msw_composted, max(CASE WHEN data_year = 2024 THEN statewide_msw_composted END) AS p_statewide_msw_composted,
           max(CASE WHEN data_year = 2025 THEN statewide_msw_digested END) AS c_statewide_msw_digested, max(CASE WHEN data_year = 2024 THEN statewide_msw_digested END) AS p_statewide_msw_digested,
           max(CASE WHEN data_year = 2025 THEN statewide_msw_landfilled END) AS c_statewide_msw_landfilled, max(CASE WHEN data_year = 2024 THEN statewide_msw_landfilled END) AS p_statewide_msw_landfilled,
           max(CASE WHEN data_year = 2025 THEN statewide_msw_diverted_total END) AS c_statewide_msw_diverted_total, max(CASE WHEN data_year = 2024 THEN statewide_msw_diverted_total END) AS p_statewide_msw_diverted_total,
           max(CASE WHEN data_year = 2025 THEN statewide_msw_recycling_rate END) AS c_statewide_msw_recycling_rate, max(CASE WHEN data_year = 2024 THEN statewide_msw_recycling_rate END) AS p_statewide_msw_recycling_rate
      FROM (SELECT 'Statewide' AS name, * FROM statewide_metrics)
      WHERE data_year IN (2024, 2025)
      GROUP BY name)
