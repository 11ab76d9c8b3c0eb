-- Weighted material tons and fractions per year text, classification and set.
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
weighted_r AS (
    UNPIVOT (
        SELECT Calendar_Year__c, data_year, Classifications__c, Classifications__c AS cls_,
               (100 - coalesce(Out_of_State__c, 0.0)) / 100 * coalesce(Municipal_Solid_Waste__c, 0.0) / 100 AS w,
               coalesce(COLUMNS(lambda c: c IN ('Combined_Total_of_Material_Recycled__c', 'Total_Paper_Materials_recycled__c', 'Total_Plastic_Materials_recycled__c', 'Total_Glass_Materials_recycled__c', 'Total_Metal_Materials_recycled__c', 'Total_Rubber_Materials_recycled__c', 'Total_Leather_Materials_recycled__c', 'Total_Textile_Materials_recycled__c', 'Total_Wood_Materials_recycled__c', 'Total_Tires_recycled__c', 'Total_Electronics_recycled__c', 'Total_ICD_recycled__c', 'Total_SW_Stream_Materials_recycled__c')), 0.0)
        FROM dated WHERE Classifications__c IS NOT NULL)
    ON COLUMNS(lambda c: c IN ('Combined_Total_of_Material_Recycled__c', 'Total_Paper_Materials_recycled__c', 'Total_Plastic_Materials_recycled__c', 'Total_Glass_Materials_recycled__c', 'Total_Metal_Materials_recycled__c', 'Total_Rubber_Materials_recycled__c', 'Total_Leather_Materials_recycled__c', 'Total_Textile_Materials_recycled__c', 'Total_Wood_Materials_recycled__c', 'Total_Tires_recycled__c', 'Total_Electronics_recycled__c', 'Total_ICD_recycled__c', 'Total_SW_Stream_Materials_recycled__c')) INTO NAME column_name VALUE tons
),
amounts_r AS (
    SELECT Calendar_Year__c, data_year, Classifications__c, column_name,
           coalesce(sum(CASE WHEN TRUE THEN w * tons END), 0.0) AS amount
    FROM weighted_r
    GROUP BY Calendar_Year__c, data_year, Classifications__c, column_name
),
fractions_r AS (
    SELECT *, CASE WHEN (amount) IS NULL OR (total_amount) IS NULL THEN NULL WHEN (total_amount) <> 0 THEN (amount) / (total_amount) WHEN (amount) > 0 THEN 'inf'::DOUBLE WHEN (amount) < 0 THEN -'inf'::DOUBLE ELSE NULL END AS percent
    FROM (SELECT *, max(CASE WHEN column_name = 'Combined_Total_of_Material_Recycled__c' THEN amount END)
                        OVER (PARTITION BY Calendar_Year__c, data_year, Classifications__c) AS total_amount
          FROM amounts_r)
),
labelled_r AS (
    SELECT *, CASE WHEN l4 = 'Paper' THEN 'Paper and Paperboard' ELSE l4 END AS material FROM (
        SELECT *, replace(replace(replace(replace(l3, ' CM', ' Compostable Material'),
                  'SW Stream', 'Other Solid Waste Stream Materials'),
                  'ICD', 'Industrial, Construction, and Demolition Materials'),
                  'BFS', 'Biosolids, Food Processing Residuals, and Sewage Sludge') AS l4
        FROM (SELECT *, replace(regexp_replace(replace(coalesce(nullif(
                  regexp_extract(column_name, 'Total_(.*)_(recei|recycled)', 1), ''), column_name), '__c', ''),
                  '_Materials$', ''), '_', ' ') AS l3
              FROM fractions_r))
),
weighted_c AS (
    UNPIVOT (
        SELECT Calendar_Year__c, data_year, Classifications__c, Classifications__c AS cls_,
               (100 - coalesce(Out_of_State__c, 0.0)) / 100 * coalesce(Municipal_Solid_Waste__c, 0.0) / 100 AS w,
               coalesce(COLUMNS(lambda c: c IN ('Total_Material_Received_Compost__c', 'Total_Paper_and_Paperboard_receiced_C__c', 'Total_Plastic_Materials_received_C__c', 'Total_Rubber_Materials_received_C__c', 'Total_Leather_Materials_received_C__c', 'Total_Textile_Materials_received_C__c', 'Total_Wood_Materials_received_C__c', 'Total_Yard_Trimmings_received_C__c', 'Total_Food_received_C__c', 'Total_Agricultural_Organics_received__c', 'Total_BFS_received__c', 'Total_Drywall_received__c', 'Total_Other_CM_received__c')), 0.0)
        FROM dated WHERE Classifications__c IS NOT NULL)
    ON COLUMNS(lambda c: c IN ('Total_Material_Received_Compost__c', 'Total_Paper_and_Paperboard_receiced_C__c', 'Total_Plastic_Materials_received_C__c', 'Total_Rubber_Materials_received_C__c', 'Total_Leather_Materials_received_C__c', 'Total_Textile_Materials_received_C__c', 'Total_Wood_Materials_received_C__c', 'Total_Yard_Trimmings_received_C__c', 'Total_Food_received_C__c', 'Total_Agricultural_Organics_received__c', 'Total_BFS_received__c', 'Total_Drywall_received__c', 'Total_Other_CM_received__c')) INTO NAME column_name VALUE tons
),
amounts_c AS (
    SELECT Calendar_Year__c, data_year, Classifications__c, column_name,
           coalesce(sum(CASE WHEN TRUE THEN w * tons END), 0.0) AS amount
    FROM weighted_c
    GROUP BY Calendar_Year__c, data_year, Classifications__c, column_name
),
fractions_c AS (
    SELECT *, CASE WHEN (amount) IS NULL OR (total_amount) IS NULL THEN NULL WHEN (total_amount) <> 0 THEN (amount) / (total_amount) WHEN (amount) > 0 THEN 'inf'::DOUBLE WHEN (amount) < 0 THEN -'inf'::DOUBLE ELSE NULL END AS percent
    FROM (SELECT *, max(CASE WHEN column_name = 'Total_Material_Received_Compost__c' THEN amount END)
                        OVER (PARTITION BY Calendar_Year__c, data_year, Classifications__c) AS total_amount
          FROM amounts_c)
),
labelled_c AS (
    SELECT *, CASE WHEN l4 = 'Paper' THEN 'Paper and Paperboard' ELSE l4 END AS material FROM (
        SELECT *, replace(replace(replace(replace(l3, ' CM', ' Compostable Material'),
                  'SW Stream', 'Other Solid Waste Stream Materials'),
                  'ICD', 'Industrial, Construction, and Demolition Materials'),
                  'BFS', 'Biosolids, Food Processing Residuals, and Sewage Sludge') AS l4
        FROM (SELECT *, replace(regexp_replace(replace(coalesce(nullif(
                  regexp_extract(column_name, 'Total_(.*)_(recei|recycled)', 1), ''), column_name), '__c', ''),
                  '_Materials$', ''), '_', ' ') AS l3
              FROM fractions_c))
)
SELECT data_year AS year_, Classifications__c AS classification, 'recycled' AS set, material, amount, percent FROM labelled_r
UNION ALL
SELECT data_year AS year_, Classifications__c AS classification, 'composted' AS set, material, amount, percent FROM labelled_c
