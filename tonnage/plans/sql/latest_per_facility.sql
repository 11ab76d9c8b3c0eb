-- Each facility's most recently modified latest revision across all years.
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
latest_facility AS (
    SELECT facility_id, regexp_replace(substr(facility_id, 4), '^0+', '') AS id_, modified,
           Facility_Name__c AS facility_name, Facility_Phone_Number__c AS phone_no_,
           Facility_Website__c AS website, Are_materials_accepted_for_drop_off__c AS accept_material_dropped_off_by_
    FROM (SELECT *, row_number() OVER (
              PARTITION BY facility_id ORDER BY modified DESC, Id DESC, Calendar_Year__c DESC NULLS LAST) AS rn
          FROM latest
          WHERE facility_id IS NOT NULL AND modified IS NOT NULL)
    WHERE rn = 1
)
SELECT * FROM latest_facility
