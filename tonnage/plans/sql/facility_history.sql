-- Periods of unchanged name and classification per facility.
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
revisions AS (
    SELECT DISTINCT facility_id, Id, Facility_Name__c AS name, Classifications__c AS class, modified
    FROM accepted
    WHERE facility_id IS NOT NULL AND modified IS NOT NULL
),
marked AS (
    SELECT *, name IS DISTINCT FROM lag(name) OVER w OR class IS DISTINCT FROM lag(class) OVER w OR row_number() OVER w = 1 AS is_new
    FROM revisions
    WINDOW w AS (PARTITION BY facility_id ORDER BY modified, Id)
),
numbered AS (
    SELECT *, sum(is_new::INT) OVER (PARTITION BY facility_id ORDER BY modified, Id) AS period FROM marked
),
periods AS (
    SELECT facility_id, period, any_value(name) AS name, any_value(class) AS class, min(modified) AS valid_from, count(*) AS revisions
    FROM numbered
    GROUP BY ALL
)
SELECT facility_id, period, name AS facility_name, class AS classification, valid_from,
       lead(valid_from) OVER (PARTITION BY facility_id ORDER BY period) AS valid_to, revisions
FROM periods
