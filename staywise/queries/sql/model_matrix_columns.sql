-- uses: matrix_inputs
SELECT
    (row_number() OVER (ORDER BY place, level) - 1)::integer AS column_no,
    concat_ws('_', source_feature, level) AS column_name,
    source_feature,
    CASE WHEN level IS NULL THEN middle END AS fill_value,
    CASE WHEN level IS NULL THEN mean END AS mean_value,
    CASE WHEN level IS NOT NULL THEN NULL WHEN deviation < 1e-12 THEN 1 ELSE deviation END AS scale_value
FROM (
    SELECT
        place, source_feature, level, middle,
        avg(coalesce(number, middle)) AS mean, stddev_pop(coalesce(number, middle)) AS deviation
    FROM matrix_inputs
    JOIN (SELECT place, coalesce(median(number), 0) AS middle FROM matrix_inputs WHERE is_fitted GROUP BY place)
        USING (place)
    WHERE is_fitted
    GROUP BY ALL
)
