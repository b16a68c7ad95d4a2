SELECT folder, coalesce(intake_files, 0) AS intake_files, file_id, file_name, modified_at, has_outcomes
FROM (SELECT folder, bool_or(file_name = 'outcomes.csv') AS has_outcomes FROM data_files GROUP BY folder)
LEFT JOIN (
    SELECT folder, file_id, file_name, modified_at, count(*) OVER (PARTITION BY folder) AS intake_files
    FROM data_files
    WHERE file_name LIKE 'intakes%.csv'
    QUALIFY row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_name) = 1
) USING (folder)
