-- One row per cat or dog stay and entry of its vector.
-- uses: cluster_inputs, robust_scaled_stays
SELECT i.* REPLACE ('' AS level), r.has_name_scaled AS entry
FROM cluster_inputs i JOIN robust_scaled_stays r USING (outcome_row)
WHERE place = 0
UNION ALL
SELECT i.* REPLACE (seen.level AS level), (i.level = seen.level)::integer
FROM cluster_inputs i JOIN (SELECT DISTINCT species, place, level FROM cluster_inputs) AS seen USING (species, place)
WHERE place > 0
