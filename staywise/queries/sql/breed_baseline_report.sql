-- uses: breed_baseline_scores
WITH scores AS (
    SELECT *, coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0) AS f1_score
    FROM breed_baseline_scores
)
SELECT *, (SELECT sum(hits) / sum(support) FROM scores) AS accuracy
FROM (
    SELECT * EXCLUDE (hits) FROM scores
    UNION ALL
    SELECT 'macro avg', sum(support)::bigint, NULL, avg(precision_score), avg(recall_score), avg(f1_score) FROM scores
    UNION ALL
    SELECT
        'weighted avg', sum(support)::bigint, NULL,
        weighted_avg(precision_score, support), weighted_avg(recall_score, support), weighted_avg(f1_score, support)
    FROM scores
)
