-- uses: cluster_entries
SELECT
    species, feature, count(*)::integer AS encoded_columns, sum(eta2) AS separation_score, avg(eta2) AS avg_encoded_eta2,
    row_number() OVER (PARTITION BY species ORDER BY round(sum(eta2), 4) DESC, place)::integer AS rank_no
FROM (
    SELECT species, feature, place, coalesce(sum(size * (bin_mean - mean) ** 2) / nullif(squares, 0), 0) AS eta2
    FROM (
        SELECT species, feature, place, level, count(*) AS size, avg(entry) AS bin_mean
        FROM cluster_entries
        GROUP BY species, feature, place, level, duration_category
    )
    JOIN (
        SELECT species, place, level, avg(entry) AS mean, var_pop(entry) * count(*) AS squares
        FROM cluster_entries
        GROUP BY ALL
    ) USING (species, place, level)
    GROUP BY species, feature, place, level, squares
)
GROUP BY species, feature, place
