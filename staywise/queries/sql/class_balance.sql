-- uses: classes, labelled_features
SELECT
    label, class_no, row_count,
    100e0 * row_count / nullif(sum(row_count) OVER (), 0) AS share_pct,
    sum(row_count) OVER () / nullif(count(nullif(row_count, 0)) OVER () * row_count, 0) AS balanced_weight
FROM (
    SELECT label, class_no, count(outcome_row) AS row_count
    FROM classes LEFT JOIN labelled_features USING (label)
    GROUP BY ALL
)
