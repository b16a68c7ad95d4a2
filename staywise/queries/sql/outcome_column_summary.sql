-- uses: outcome_cells
SELECT
    column_name,
    sum(all_rows)::bigint AS total_rows,
    sum(filled_rows)::bigint AS non_null,
    count(cell) AS distinct_values,
    first(cell ORDER BY filled_rows DESC, cell) AS top_value,
    max(filled_rows) AS top_count
FROM (SELECT column_name, cell, count(*) AS all_rows, count(cell) AS filled_rows FROM outcome_cells GROUP BY ALL)
GROUP BY column_name
