-- Tons per year text and share column, allocated by the reports' percentage shares.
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
)
SELECT name, data_year, county_wide_msw_recycled, county_wide_msw_composted, county_wide_msw_digested, county_wide_msw_landfilled FROM allocation
