-- Latest accepted revision per facility and year text, measures in a map.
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
)
SELECT Id, facility_id, Facility_Name__c, Calendar_Year__c, Classifications__c,
       Are_materials_accepted_for_drop_off__c, Facility_Phone_Number__c, Facility_Website__c, modified,
       MAP {
        'Municipal_Solid_Waste__c': Municipal_Solid_Waste__c,
        'Out_of_State__c': Out_of_State__c,
        'Annual_Recycling_Contamination_Rate__c': Annual_Recycling_Contamination_Rate__c,
        'Alder_County__c': Alder_County__c,
        'Basin_Ridge_County__c': Basin_Ridge_County__c,
        'Cedar_Flat_County__c': Cedar_Flat_County__c,
        'Dunmore_County__c': Dunmore_County__c,
        'Elkhorn_County__c': Elkhorn_County__c,
        'Fallow_County__c': Fallow_County__c,
        'Granite_County__c': Granite_County__c,
        'Harlow_County__c': Harlow_County__c,
        'Iron_Gap_County__c': Iron_Gap_County__c,
        'Juniper_County__c': Juniper_County__c,
        'Kestrel_County__c': Kestrel_County__c,
        'Larkspur_County__c': Larkspur_County__c,
        'Millrace_County__c': Millrace_County__c,
        'North_Fork_County__c': North_Fork_County__c,
        'Oxbow_County__c': Oxbow_County__c,
        'Pinyon_County__c': Pinyon_County__c,
        'Quarry_County__c': Quarry_County__c,
        'Redrock_County__c': Redrock_County__c,
        'Sagebrush_County__c': Sagebrush_County__c,
        'Tamarack_County__c': Tamarack_County__c,
        'Upper_Vale_County__c': Upper_Vale_County__c,
        'Willow_Bend_County__c': Willow_Bend_County__c,
        'Yarrow_County__c': Yarrow_County__c,
        'Zephyr_County__c': Zephyr_County__c,
        'Municipal_Waste_In_State_in_Tons__c': Municipal_Waste_In_State_in_Tons__c,
        'Combined_Total_of_Material_Recycled__c': Combined_Total_of_Material_Recycled__c,
        'Total_Materials_recycled__c': Total_Materials_recycled__c,
        'Total_Materials_sent_to_composting__c': Total_Materials_sent_to_composting__c,
        'Combined_Total_Material_for_Compostion__c': Combined_Total_Material_for_Compostion__c,
        'Total_Material_managed_by_ADC__c': Total_Material_managed_by_ADC__c,
        'Combined_Total_Material_for_Combustion__c': Combined_Total_Material_for_Combustion__c,
        'Total_Materials_combusted__c': Total_Materials_combusted__c,
        'Total_waste_tires_recycled_in_Tons__c': Total_waste_tires_recycled_in_Tons__c,
        'Total_WT_for_combustion_in_Tons__c': Total_WT_for_combustion_in_Tons__c,
        'Total_Paper_Materials_recycled__c': Total_Paper_Materials_recycled__c,
        'Total_Plastic_Materials_recycled__c': Total_Plastic_Materials_recycled__c,
        'Total_Glass_Materials_recycled__c': Total_Glass_Materials_recycled__c,
        'Total_Metal_Materials_recycled__c': Total_Metal_Materials_recycled__c,
        'Total_Rubber_Materials_recycled__c': Total_Rubber_Materials_recycled__c,
        'Total_Leather_Materials_recycled__c': Total_Leather_Materials_recycled__c,
        'Total_Textile_Materials_recycled__c': Total_Textile_Materials_recycled__c,
        'Total_Wood_Materials_recycled__c': Total_Wood_Materials_recycled__c,
        'Total_Tires_recycled__c': Total_Tires_recycled__c,
        'Total_Electronics_recycled__c': Total_Electronics_recycled__c,
        'Total_ICD_recycled__c': Total_ICD_recycled__c,
        'Total_SW_Stream_Materials_recycled__c': Total_SW_Stream_Materials_recycled__c,
        'Total_Material_Received_Compost__c': Total_Material_Received_Compost__c,
        'Total_Paper_and_Paperboard_receiced_C__c': Total_Paper_and_Paperboard_receiced_C__c,
        'Total_Plastic_Materials_received_C__c': Total_Plastic_Materials_received_C__c,
        'Total_Rubber_Materials_received_C__c': Total_Rubber_Materials_received_C__c,
        'Total_Leather_Materials_received_C__c': Total_Leather_Materials_received_C__c,
        'Total_Textile_Materials_received_C__c': Total_Textile_Materials_received_C__c,
        'Total_Wood_Materials_received_C__c': Total_Wood_Materials_received_C__c,
        'Total_Yard_Trimmings_received_C__c': Total_Yard_Trimmings_received_C__c,
        'Total_Food_received_C__c': Total_Food_received_C__c,
        'Total_Agricultural_Organics_received__c': Total_Agricultural_Organics_received__c,
        'Total_BFS_received__c': Total_BFS_received__c,
        'Total_Drywall_received__c': Total_Drywall_received__c,
        'Total_Other_CM_received__c': Total_Other_CM_received__c
       } AS measures
FROM latest
