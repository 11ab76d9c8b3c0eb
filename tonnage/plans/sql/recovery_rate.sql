-- Uncontaminated share of material received for recycling per year text.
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
recovery_rows AS (
    SELECT Calendar_Year__c, data_year, r,
           CASE WHEN (r) IS NULL OR ((100 - Annual_Recycling_Contamination_Rate__c) / 100) IS NULL THEN NULL WHEN ((100 - Annual_Recycling_Contamination_Rate__c) / 100) <> 0 THEN (r) / ((100 - Annual_Recycling_Contamination_Rate__c) / 100) WHEN (r) > 0 THEN 'inf'::DOUBLE WHEN (r) < 0 THEN -'inf'::DOUBLE ELSE NULL END AS received
    FROM (SELECT *, Combined_Total_of_Material_Recycled__c * (100 - Out_of_State__c) / 100
                     * Municipal_Solid_Waste__c / 100 AS r
          FROM dated)
),
recovery_sums AS (
    SELECT data_year, coalesce(sum(r), 0.0) AS sr, coalesce(sum(received), 0.0) AS sv
    FROM recovery_rows
    GROUP BY Calendar_Year__c, data_year
),
recovery_rate AS (
    SELECT data_year,
           CASE WHEN isnan(q) OR isinf(q) THEN NULL ELSE q END AS annual_recycling_uncontaminated_rate
    FROM (SELECT data_year, (CASE WHEN (sr) IS NULL OR (sv) IS NULL THEN NULL WHEN (sv) <> 0 THEN (sr) / (sv) WHEN (sr) > 0 THEN 'inf'::DOUBLE WHEN (sr) < 0 THEN -'inf'::DOUBLE ELSE NULL END) * 100 AS q FROM recovery_sums)
)
SELECT * FROM recovery_rate
