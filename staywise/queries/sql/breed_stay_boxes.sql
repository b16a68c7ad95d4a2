-- uses: cat_and_dog_stays
WITH plotted AS (SELECT species, primary_breed, length_of_stay_days + 0.1 AS shifted FROM cat_and_dog_stays)
SELECT
    species, primary_breed, count(*) AS stays,
    least(q1, min(shifted) FILTER (shifted >= q1 - 1.5 * (q3 - q1) - 1e-9)) AS whisker_low,
    q1, q2, q3,
    greatest(q3, max(shifted) FILTER (shifted <= q3 + 1.5 * (q3 - q1) + 1e-9)) AS whisker_high
FROM plotted
JOIN (
    SELECT
        species, primary_breed,
        quantile_cont(shifted, 0.25) AS q1, quantile_cont(shifted, 0.5) AS q2, quantile_cont(shifted, 0.75) AS q3
    FROM plotted
    GROUP BY ALL
) USING (species, primary_breed)
GROUP BY species, primary_breed, q1, q2, q3
