-- Facility metric comparison of 2025 with 2024 per (id, name, classification).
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
)
SELECT id, name, classification,
       CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(c_msw_recycled - p_msw_recycled) THEN NULL ELSE c_msw_recycled - p_msw_recycled END) IS NULL OR (p_msw_recycled) IS NULL THEN NULL WHEN (p_msw_recycled) <> 0 THEN (CASE WHEN isnan(c_msw_recycled - p_msw_recycled) THEN NULL ELSE c_msw_recycled - p_msw_recycled END) / (p_msw_recycled) WHEN (CASE WHEN isnan(c_msw_recycled - p_msw_recycled) THEN NULL ELSE c_msw_recycled - p_msw_recycled END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_msw_recycled - p_msw_recycled) THEN NULL ELSE c_msw_recycled - p_msw_recycled END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(c_msw_recycled - p_msw_recycled) THEN NULL ELSE c_msw_recycled - p_msw_recycled END) IS NULL OR (p_msw_recycled) IS NULL THEN NULL WHEN (p_msw_recycled) <> 0 THEN (CASE WHEN isnan(c_msw_recycled - p_msw_recycled) THEN NULL ELSE c_msw_recycled - p_msw_recycled END) / (p_msw_recycled) WHEN (CASE WHEN isnan(c_msw_recycled - p_msw_recycled) THEN NULL ELSE c_msw_recycled - p_msw_recycled END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_msw_recycled - p_msw_recycled) THEN NULL ELSE c_msw_recycled - p_msw_recycled END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS msw_recycled_pct_change, c_msw_recycled AS msw_recycled_2025, p_msw_recycled AS msw_recycled_2024, CASE WHEN isnan(c_msw_recycled - p_msw_recycled) THEN NULL ELSE c_msw_recycled - p_msw_recycled END AS msw_recycled_diff,
       CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(c_msw_composted - p_msw_composted) THEN NULL ELSE c_msw_composted - p_msw_composted END) IS NULL OR (p_msw_composted) IS NULL THEN NULL WHEN (p_msw_composted) <> 0 THEN (CASE WHEN isnan(c_msw_composted - p_msw_composted) THEN NULL ELSE c_msw_composted - p_msw_composted END) / (p_msw_composted) WHEN (CASE WHEN isnan(c_msw_composted - p_msw_composted) THEN NULL ELSE c_msw_composted - p_msw_composted END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_msw_composted - p_msw_composted) THEN NULL ELSE c_msw_composted - p_msw_composted END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(c_msw_composted - p_msw_composted) THEN NULL ELSE c_msw_composted - p_msw_composted END) IS NULL OR (p_msw_composted) IS NULL THEN NULL WHEN (p_msw_composted) <> 0 THEN (CASE WHEN isnan(c_msw_composted - p_msw_composted) THEN NULL ELSE c_msw_composted - p_msw_composted END) / (p_msw_composted) WHEN (CASE WHEN isnan(c_msw_composted - p_msw_composted) THEN NULL ELSE c_msw_composted - p_msw_composted END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_msw_composted - p_msw_composted) THEN NULL ELSE c_msw_composted - p_msw_composted END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS msw_composted_pct_change, c_msw_composted AS msw_composted_2025, p_msw_composted AS msw_composted_2024, CASE WHEN isnan(c_msw_composted - p_msw_composted) THEN NULL ELSE c_msw_composted - p_msw_composted END AS msw_composted_diff,
       CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(c_msw_digested - p_msw_digested) THEN NULL ELSE c_msw_digested - p_msw_digested END) IS NULL OR (p_msw_digested) IS NULL THEN NULL WHEN (p_msw_digested) <> 0 THEN (CASE WHEN isnan(c_msw_digested - p_msw_digested) THEN NULL ELSE c_msw_digested - p_msw_digested END) / (p_msw_digested) WHEN (CASE WHEN isnan(c_msw_digested - p_msw_digested) THEN NULL ELSE c_msw_digested - p_msw_digested END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_msw_digested - p_msw_digested) THEN NULL ELSE c_msw_digested - p_msw_digested END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(c_msw_digested - p_msw_digested) THEN NULL ELSE c_msw_digested - p_msw_digested END) IS NULL OR (p_msw_digested) IS NULL THEN NULL WHEN (p_msw_digested) <> 0 THEN (CASE WHEN isnan(c_msw_digested - p_msw_digested) THEN NULL ELSE c_msw_digested - p_msw_digested END) / (p_msw_digested) WHEN (CASE WHEN isnan(c_msw_digested - p_msw_digested) THEN NULL ELSE c_msw_digested - p_msw_digested END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_msw_digested - p_msw_digested) THEN NULL ELSE c_msw_digested - p_msw_digested END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS msw_digested_pct_change, c_msw_digested AS msw_digested_2025, p_msw_digested AS msw_digested_2024, CASE WHEN isnan(c_msw_digested - p_msw_digested) THEN NULL ELSE c_msw_digested - p_msw_digested END AS msw_digested_diff,
       CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(c_msw_landfilled - p_msw_landfilled) THEN NULL ELSE c_msw_landfilled - p_msw_landfilled END) IS NULL OR (p_msw_landfilled) IS NULL THEN NULL WHEN (p_msw_landfilled) <> 0 THEN (CASE WHEN isnan(c_msw_landfilled - p_msw_landfilled) THEN NULL ELSE c_msw_landfilled - p_msw_landfilled END) / (p_msw_landfilled) WHEN (CASE WHEN isnan(c_msw_landfilled - p_msw_landfilled) THEN NULL ELSE c_msw_landfilled - p_msw_landfilled END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_msw_landfilled - p_msw_landfilled) THEN NULL ELSE c_msw_landfilled - p_msw_landfilled END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(c_msw_landfilled - p_msw_landfilled) THEN NULL ELSE c_msw_landfilled - p_msw_landfilled END) IS NULL OR (p_msw_landfilled) IS NULL THEN NULL WHEN (p_msw_landfilled) <> 0 THEN (CASE WHEN isnan(c_msw_landfilled - p_msw_landfilled) THEN NULL ELSE c_msw_landfilled - p_msw_landfilled END) / (p_msw_landfilled) WHEN (CASE WHEN isnan(c_msw_landfilled - p_msw_landfilled) THEN NULL ELSE c_msw_landfilled - p_msw_landfilled END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_msw_landfilled - p_msw_landfilled) THEN NULL ELSE c_msw_landfilled - p_msw_landfilled END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS msw_landfilled_pct_change, c_msw_landfilled AS msw_landfilled_2025, p_msw_landfilled AS msw_landfilled_2024, CASE WHEN isnan(c_msw_landfilled - p_msw_landfilled) THEN NULL ELSE c_msw_landfilled - p_msw_landfilled END AS msw_landfilled_diff,
       CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(c_msw_recycling_rate - p_msw_recycling_rate) THEN NULL ELSE c_msw_recycling_rate - p_msw_recycling_rate END) IS NULL OR (p_msw_recycling_rate) IS NULL THEN NULL WHEN (p_msw_recycling_rate) <> 0 THEN (CASE WHEN isnan(c_msw_recycling_rate - p_msw_recycling_rate) THEN NULL ELSE c_msw_recycling_rate - p_msw_recycling_rate END) / (p_msw_recycling_rate) WHEN (CASE WHEN isnan(c_msw_recycling_rate - p_msw_recycling_rate) THEN NULL ELSE c_msw_recycling_rate - p_msw_recycling_rate END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_msw_recycling_rate - p_msw_recycling_rate) THEN NULL ELSE c_msw_recycling_rate - p_msw_recycling_rate END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(c_msw_recycling_rate - p_msw_recycling_rate) THEN NULL ELSE c_msw_recycling_rate - p_msw_recycling_rate END) IS NULL OR (p_msw_recycling_rate) IS NULL THEN NULL WHEN (p_msw_recycling_rate) <> 0 THEN (CASE WHEN isnan(c_msw_recycling_rate - p_msw_recycling_rate) THEN NULL ELSE c_msw_recycling_rate - p_msw_recycling_rate END) / (p_msw_recycling_rate) WHEN (CASE WHEN isnan(c_msw_recycling_rate - p_msw_recycling_rate) THEN NULL ELSE c_msw_recycling_rate - p_msw_recycling_rate END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_msw_recycling_rate - p_msw_recycling_rate) THEN NULL ELSE c_msw_recycling_rate - p_msw_recycling_rate END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS msw_recycling_rate_pct_change, c_msw_recycling_rate AS msw_recycling_rate_2025, p_msw_recycling_rate AS msw_recycling_rate_2024, CASE WHEN isnan(c_msw_recycling_rate - p_msw_recycling_rate) THEN NULL ELSE c_msw_recycling_rate - p_msw_recycling_rate END AS msw_recycling_rate_diff,
       CASE WHEN isnan((CASE WHEN (CASE WHEN isnan(c_percent_msw - p_percent_msw) THEN NULL ELSE c_percent_msw - p_percent_msw END) IS NULL OR (p_percent_msw) IS NULL THEN NULL WHEN (p_percent_msw) <> 0 THEN (CASE WHEN isnan(c_percent_msw - p_percent_msw) THEN NULL ELSE c_percent_msw - p_percent_msw END) / (p_percent_msw) WHEN (CASE WHEN isnan(c_percent_msw - p_percent_msw) THEN NULL ELSE c_percent_msw - p_percent_msw END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_percent_msw - p_percent_msw) THEN NULL ELSE c_percent_msw - p_percent_msw END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100) THEN NULL ELSE (CASE WHEN (CASE WHEN isnan(c_percent_msw - p_percent_msw) THEN NULL ELSE c_percent_msw - p_percent_msw END) IS NULL OR (p_percent_msw) IS NULL THEN NULL WHEN (p_percent_msw) <> 0 THEN (CASE WHEN isnan(c_percent_msw - p_percent_msw) THEN NULL ELSE c_percent_msw - p_percent_msw END) / (p_percent_msw) WHEN (CASE WHEN isnan(c_percent_msw - p_percent_msw) THEN NULL ELSE c_percent_msw - p_percent_msw END) > 0 THEN 'inf'::DOUBLE WHEN (CASE WHEN isnan(c_percent_msw - p_percent_msw) THEN NULL ELSE c_percent_msw - p_percent_msw END) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 END AS percent_msw_pct_change, c_percent_msw AS percent_msw_2025, p_percent_msw AS percent_msw_2024, CASE WHEN isnan(c_percent_msw - p_percent_msw) THEN NULL ELSE c_percent_msw - p_percent_msw END AS percent_msw_diff
FROM (SELECT id, name, classification,
           max(CASE WHEN data_year = 2025 THEN msw_recycled END) AS c_msw_recycled, max(CASE WHEN data_year = 2024 THEN msw_recycled END) AS p_msw_recycled,
           max(CASE WHEN data_year = 2025 THEN msw_composted END) AS c_msw_composted, max(CASE WHEN data_year = 2024 THEN msw_composted END) AS p_msw_composted,
           max(CASE WHEN data_year = 2025 THEN msw_digested END) AS c_msw_digested, max(CASE WHEN data_year = 2024 THEN msw_digested END) AS p_msw_digested,
           max(CASE WHEN data_year = 2025 THEN msw_landfilled END) AS c_msw_landfilled, max(CASE WHEN data_year = 2024 THEN msw_landfilled END) AS p_msw_landfilled,
           max(CASE WHEN data_year = 2025 THEN msw_recycling_rate END) AS c_msw_recycling_rate, max(CASE WHEN data_year = 2024 THEN msw_recycling_rate END) AS p_msw_recycling_rate,
           max(CASE WHEN data_year = 2025 THEN percent_msw END) AS c_percent_msw, max(CASE WHEN data_year = 2024 THEN percent_msw END) AS p_percent_msw
      FROM fac_rows
      WHERE data_year IN (2024, 2025)
      GROUP BY id, name, classification)
