-- uses: merged_cells
SELECT column_name, cell AS raw_value, count(*) AS row_count
FROM merged_cells
WHERE column_name IN ('sex_upon_intake', 'age_upon_intake')
GROUP BY ALL
