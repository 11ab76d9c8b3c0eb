-- County share columns of the export in table order, then the out-of-state share.
SELECT column_name,
       CAST(row_number() OVER (ORDER BY column_name = 'Out_of_State__c', ordinal_position) AS INTEGER) AS position,
       replace(replace(column_name, '__c', ''), '_', ' ') AS label,
       regexp_replace(column_name, '[_c]+$', '') AS metric_name
FROM information_schema.columns
WHERE table_name = 'facility_reports' AND (column_name LIKE '%\_County%' ESCAPE '\' OR column_name = 'Out_of_State__c')
