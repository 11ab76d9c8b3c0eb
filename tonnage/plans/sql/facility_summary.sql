-- Diverted and recycled tons per year and short id with current name and contact details.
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
facility_tons AS (
    SELECT data_year, Facility_Name__c AS facility_name, facility_id, regexp_replace(substr(facility_id, 4), '^0+', '') AS id_,
           nullif(coalesce(sum(coalesce(Combined_Total_of_Material_Recycled__c, 0.0) + coalesce(Total_Materials_recycled__c, 0.0) + coalesce(Total_Materials_sent_to_composting__c, 0.0) + coalesce(Combined_Total_Material_for_Compostion__c, 0.0) + coalesce(Total_Material_managed_by_ADC__c, 0.0) + coalesce(Combined_Total_Material_for_Combustion__c, 0.0) + coalesce(Total_Materials_combusted__c, 0.0) + coalesce(Total_waste_tires_recycled_in_Tons__c, 0.0) + coalesce(Total_WT_for_combustion_in_Tons__c, 0.0)), 0.0), 0.0)
               AS tons_of_material_diverted_from_,
           nullif(coalesce(sum(coalesce(Combined_Total_of_Material_Recycled__c, 0.0)), 0.0), 0.0) AS tons_recycled_at_recycle_fac
    FROM dated
    WHERE Facility_Name__c IS NOT NULL AND facility_id IS NOT NULL
    GROUP BY Calendar_Year__c, data_year, Facility_Name__c, facility_id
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
),
facility_summary AS (
    SELECT t.data_year, t.id_, t.tons_of_material_diverted_from_, t.tons_recycled_at_recycle_fac,
           l.accept_material_dropped_off_by_, l.phone_no_, l.website, l.facility_name
    FROM facility_tons t LEFT JOIN latest_facility l ON t.id_ = l.id_
)
SELECT * FROM facility_summary
