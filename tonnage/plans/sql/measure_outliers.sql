-- Measures that are negative or at least 100 times the median of the facility's other years.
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
long AS (
    UNPIVOT (
        SELECT * EXCLUDE (Classifications__c, Are_materials_accepted_for_drop_off__c, Facility_Phone_Number__c, Facility_Website__c, modified)
        FROM latest
        WHERE facility_id IS NOT NULL AND Calendar_Year__c IS NOT NULL
    )
    ON COLUMNS('^(Municipal_|Out_of_State|Annual_Recycling|Combined_|Total_)|_County')
    INTO NAME measure VALUE value
),
compared AS (
    SELECT a.*, (
        SELECT median(b.value)
        FROM long b
        WHERE b.facility_id = a.facility_id AND b.measure = a.measure AND b.Calendar_Year__c <> a.Calendar_Year__c
          AND b.value > 0 AND isfinite(b.value)
    ) AS typical
    FROM long a
)
SELECT facility_id, Calendar_Year__c, measure, Id, Facility_Name__c AS facility_name,
       CASE WHEN value < 0 THEN 'negative' ELSE 'high' END AS reason, value, typical, value / typical AS times
FROM compared
WHERE value < 0 OR value >= 100 * typical
