-- uses: labelled_features, latest_intake_per_animal, model_matrix_columns, model_matrix
SELECT
    count(*) AS labelled_rows,
    count(DISTINCT [breed]) AS raw_breeds,
    count(DISTINCT primary_breed) AS primary_breeds,
    (SELECT count(mean_value)::integer FROM model_matrix_columns) AS numeric_columns,
    (SELECT (count(*) - count(mean_value))::integer FROM model_matrix_columns) AS one_hot_columns,
    (SELECT count(*)::integer FROM model_matrix_columns) AS total_columns,
    (SELECT count(*) FROM model_matrix) AS matrix_rows,
    (SELECT count(*) FROM (SELECT unnest(features) AS cell FROM model_matrix) WHERE isfinite(cell) IS NOT TRUE)
        AS non_finite_cells
FROM labelled_features JOIN latest_intake_per_animal USING (outcome_row)
