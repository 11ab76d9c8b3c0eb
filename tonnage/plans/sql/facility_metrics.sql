-- Municipal tons and recycling rate per dated latest revision.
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
facility_metrics AS (
    SELECT data_year, facility_id AS id, Facility_Name__c AS name,
           rec AS msw_recycled, comp AS msw_composted, dig AS msw_digested, land AS msw_landfilled,
           CASE WHEN (rec + comp + dig) IS NULL OR (rec + comp + dig + land) IS NULL THEN NULL WHEN (rec + comp + dig + land) <> 0 THEN (rec + comp + dig) / (rec + comp + dig + land) WHEN (rec + comp + dig) > 0 THEN 'inf'::DOUBLE WHEN (rec + comp + dig) < 0 THEN -'inf'::DOUBLE ELSE NULL END * 100 AS msw_recycling_rate
    FROM (SELECT *, Municipal_Solid_Waste__c / 100.0 * Combined_Total_of_Material_Recycled__c AS rec,
                 Municipal_Solid_Waste__c / 100.0 * Total_Materials_sent_to_composting__c AS comp,
                 Municipal_Solid_Waste__c / 100.0 * Total_Material_managed_by_ADC__c AS dig,
                 Municipal_Waste_In_State_in_Tons__c AS land
          FROM dated)
)
SELECT * FROM facility_metrics
