-- Facility county-share comparison of 2025 with 2024, one row per facility entity and county.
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
share_long AS (
    UNPIVOT (SELECT id, name, classification, data_year, coalesce(COLUMNS('_County__c$'), 'NaN'::DOUBLE) FROM fac_rows)
    ON COLUMNS('_County__c$') INTO NAME share_col VALUE share_raw
),
share_vals AS (
    SELECT id, name, classification, data_year, regexp_replace(share_col, '[_c]+$', '') AS county,
           CASE WHEN isnan(share_raw) THEN NULL ELSE share_raw END AS share
    FROM share_long
)
SELECT id, name, classification, county,
       CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(c_share - p_share) THEN NULL ELSE c_share - p_share END) IS NULL OR (p_share) IS NULL THEN NULL WHEN (p_share) <> 0 THEN (CASE WHEN isnan(c_share - p_share) THEN NULL ELSE c_share - p_share END) / (p_share) WHEN (CASE WHEN isnan(c_share - p_share) THEN NULL ELSE c_share - p_share END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_share - p_share) THEN NULL ELSE c_share - p_share END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(c_share - p_share) THEN NULL ELSE c_share - p_share END) IS NULL OR (p_share) IS NULL THEN NULL WHEN (p_share) <> 0 THEN (CASE WHEN isnan(c_share - p_share) THEN NULL ELSE c_share - p_share END) / (p_share) WHEN (CASE WHEN isnan(c_share - p_share) THEN NULL ELSE c_share - p_share END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_share - p_share) THEN NULL ELSE c_share - p_share END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS pct_change, c_share AS current, p_share AS previous, CASE WHEN isnan(c_share - p_share) THEN NULL ELSE c_share - p_share END AS diff
FROM (SELECT id, name, classification, county,
           max(CASE WHEN data_year = 2025 THEN share END) AS c_share, max(CASE WHEN data_year = 2024 THEN share END) AS p_share
      FROM share_vals
      WHERE data_year IN (2024, 2025)
      GROUP BY id, name, classification, county)
