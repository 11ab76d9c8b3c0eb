-- Revisions left out or unreadable, with every reason.
WITH
checked AS (
    SELECT Id, Status__c, Calendar_Year__c, LastModifiedDate,
        list_sort(list_filter([
            CASE WHEN Status__c IS NULL OR Status__c <> 'Submitted' THEN 'not_submitted' END,
            CASE WHEN RecordType.Name IS NULL OR RecordType.Name <> 'Annual Report' THEN 'not_annual' END,
            CASE WHEN Facility__r.Solid_Waste_Facility_ID_Number__c IS NULL THEN 'no_facility_id' END,
            CASE WHEN Calendar_Year__c IS NULL THEN 'no_year' END,
            CASE WHEN Calendar_Year__c IS NOT NULL AND NOT regexp_full_match(
                regexp_replace(Calendar_Year__c, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN 'bad_year' END,
            CASE WHEN LastModifiedDate IS NOT NULL AND (CASE WHEN regexp_full_match(LastModifiedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(\+0000)?')
                OR regexp_full_match(LastModifiedDate, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN TRY_CAST(replace(regexp_replace(LastModifiedDate, '\+0000$', ''), 'T', ' ') AS TIMESTAMP)
        END) IS NULL THEN 'bad_time' END
        ], lambda x: x IS NOT NULL)) AS reasons
    FROM facility_reports
)
SELECT * FROM checked WHERE len(reasons) > 0
