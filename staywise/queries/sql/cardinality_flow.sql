-- uses: outcome_cells, merged_cells, listed_texts
SELECT
    dataset, column_name, count(*) AS raw_distinct,
    count(DISTINCT CASE column_name WHEN 'breed' THEN primary_breed ELSE primary_color END) AS simplified_distinct
FROM (SELECT 'outcomes' AS dataset, * FROM outcome_cells UNION SELECT 'merged', * FROM merged_cells)
JOIN listed_texts ON raw IS NOT DISTINCT FROM cell
WHERE column_name IN ('breed', 'color')
GROUP BY dataset, column_name
