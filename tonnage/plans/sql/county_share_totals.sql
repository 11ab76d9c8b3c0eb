-- Sum of county and out-of-state shares per dated latest revision, and its gap to 100.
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
)
SELECT facility_id, Calendar_Year__c, data_year,
       coalesce(Alder_County__c, 0.0) + coalesce(Basin_Ridge_County__c, 0.0) + coalesce(Cedar_Flat_County__c, 0.0) + coalesce(Dunmore_County__c, 0.0) + coalesce(Elkhorn_County__c, 0.0) + coalesce(Fallow_County__c, 0.0) + coalesce(Granite_County__c, 0.0) + coalesce(Harlow_County__c, 0.0) + coalesce(Iron_Gap_County__c, 0.0) + coalesce(Juniper_County__c, 0.0) + coalesce(Kestrel_County__c, 0.0) + coalesce(Larkspur_County__c, 0.0) + coalesce(Millrace_County__c, 0.0) + coalesce(North_Fork_County__c, 0.0) + coalesce(Oxbow_County__c, 0.0) + coalesce(Pinyon_County__c, 0.0) + coalesce(Quarry_County__c, 0.0) + coalesce(Redrock_County__c, 0.0) + coalesce(Sagebrush_County__c, 0.0) + coalesce(Tamarack_County__c, 0.0) + coalesce(Upper_Vale_County__c, 0.0) + coalesce(Willow_Bend_County__c, 0.0) + coalesce(Yarrow_County__c, 0.0) + coalesce(Zephyr_County__c, 0.0) + coalesce(Out_of_State__c, 0.0) AS share_total,
       CAST(CASE WHEN Alder_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Basin_Ridge_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Cedar_Flat_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Dunmore_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Elkhorn_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Fallow_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Granite_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Harlow_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Iron_Gap_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Juniper_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Kestrel_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Larkspur_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Millrace_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN North_Fork_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Oxbow_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Pinyon_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Quarry_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Redrock_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Sagebrush_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Tamarack_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Upper_Vale_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Willow_Bend_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Yarrow_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Zephyr_County__c IS NULL THEN 0 ELSE 1 END + CASE WHEN Out_of_State__c IS NULL THEN 0 ELSE 1 END AS INTEGER) AS n_shares,
       coalesce(Alder_County__c, 0.0) + coalesce(Basin_Ridge_County__c, 0.0) + coalesce(Cedar_Flat_County__c, 0.0) + coalesce(Dunmore_County__c, 0.0) + coalesce(Elkhorn_County__c, 0.0) + coalesce(Fallow_County__c, 0.0) + coalesce(Granite_County__c, 0.0) + coalesce(Harlow_County__c, 0.0) + coalesce(Iron_Gap_County__c, 0.0) + coalesce(Juniper_County__c, 0.0) + coalesce(Kestrel_County__c, 0.0) + coalesce(Larkspur_County__c, 0.0) + coalesce(Millrace_County__c, 0.0) + coalesce(North_Fork_County__c, 0.0) + coalesce(Oxbow_County__c, 0.0) + coalesce(Pinyon_County__c, 0.0) + coalesce(Quarry_County__c, 0.0) + coalesce(Redrock_County__c, 0.0) + coalesce(Sagebrush_County__c, 0.0) + coalesce(Tamarack_County__c, 0.0) + coalesce(Upper_Vale_County__c, 0.0) + coalesce(Willow_Bend_County__c, 0.0) + coalesce(Yarrow_County__c, 0.0) + coalesce(Zephyr_County__c, 0.0) + coalesce(Out_of_State__c, 0.0) - 100 AS off_by
FROM dated
