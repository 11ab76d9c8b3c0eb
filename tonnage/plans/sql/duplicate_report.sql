-- Facilities with several accepted revisions for a year, and those years.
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
)
SELECT facility_id, string_agg(Calendar_Year__c, ', ' ORDER BY Calendar_Year__c) AS years
FROM (SELECT facility_id, Calendar_Year__c FROM accepted
      WHERE facility_id IS NOT NULL AND Calendar_Year__c IS NOT NULL
      GROUP BY facility_id, Calendar_Year__c HAVING count(*) > 1)
GROUP BY facility_id
