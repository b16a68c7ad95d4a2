-- uses: cluster_inputs
SELECT
    species, feature, count(*)::integer AS group_count, string_agg(size::varchar, '|' ORDER BY size) AS size_summary,
    min(size) AS min_size, max(size) AS max_size, min(size) / sum(size) AS min_ratio, max(size) / sum(size) AS max_ratio,
    20 * min(size) < max(size) AS is_imbalanced,
    max(mean_days) - min(mean_days) AS mean_spread_days
FROM (
    SELECT species, feature, level, count(*) AS size, avg(length_of_stay_days) AS mean_days
    FROM cluster_inputs
    GROUP BY ALL
)
GROUP BY species, feature
