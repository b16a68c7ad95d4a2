-- The vector of every merged animal and arrival.
-- uses: matrix_inputs, model_matrix_columns
SELECT
    is_arrival, row_id,
    list(
        coalesce((coalesce(number, fill_value) - mean_value) / scale_value, has_level::integer) ORDER BY column_no
    ) AS features,
    (5 - count(*) FILTER (has_level))::integer AS unseen_features
FROM (
    SELECT *, column_name = source_feature || '_' || level AS has_level
    FROM matrix_inputs JOIN model_matrix_columns USING (source_feature)
)
GROUP BY is_arrival, row_id
