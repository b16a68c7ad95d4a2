-- uses: cluster_entries
SELECT outcome_row, species, list(entry ORDER BY place, level) AS features FROM cluster_entries GROUP BY ALL
