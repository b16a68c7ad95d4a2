-- uses: outcome_cells, merged_cells
SELECT
    dataset, column_name, count(*) AS total_rows, count(*) - count(cell) AS missing_count,
    100e0 * missing_count / total_rows AS missing_pct
FROM (SELECT 'outcomes' AS dataset, * FROM outcome_cells UNION ALL SELECT 'merged', * FROM merged_cells)
GROUP BY dataset, column_name
HAVING missing_count > 0
