-- uses: unpooled_stays
SELECT
    species, breed_before, stays, stays / species_stays AS species_share,
    CASE WHEN 100 * stays >= species_stays OR breed_before = 'Unknown' THEN breed_before ELSE 'Other' END AS breed_after
FROM (
    SELECT
        species, primary_breed AS breed_before, count(*) AS stays,
        sum(count(*)) OVER (PARTITION BY species) AS species_stays
    FROM unpooled_stays
    WHERE species IS NOT NULL
    GROUP BY species, primary_breed
)
