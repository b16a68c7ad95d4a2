-- uses: holdout_quotas
SELECT
    prediction, train_rows, test_rows,
    hits / test_rows AS accuracy,
    2 * hits / (hits + test_rows) / (tested_classes + (hits = 0)::integer) AS macro_f1,
    2 * hits / (hits + test_rows) * hits / test_rows AS weighted_f1
FROM (
    SELECT
        first(label ORDER BY row_count - tested DESC, class_no) AS prediction,
        first(tested ORDER BY row_count - tested DESC, class_no) AS hits,
        sum(row_count - tested)::bigint AS train_rows,
        sum(tested)::bigint AS test_rows,
        count(*) FILTER (tested > 0) AS tested_classes
    FROM holdout_quotas
)
