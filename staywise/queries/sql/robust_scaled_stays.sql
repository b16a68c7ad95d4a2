-- uses: cat_and_dog_stays
WITH filled AS (
    SELECT
        outcome_row, species, has_name::double AS named,
        coalesce(intake_age_days, median(intake_age_days) OVER (PARTITION BY species)) AS aged
    FROM cat_and_dog_stays
)
SELECT
    outcome_row, species,
    (named - names[2]) / coalesce(nullif(names[3] - names[1], 0), 1) AS has_name_scaled,
    (aged - ages[2]) / coalesce(nullif(ages[3] - ages[1], 0), 1) AS age_scaled
FROM filled
JOIN (
    SELECT species, quantile_cont(named, [0.25, 0.5, 0.75]) AS names, quantile_cont(aged, [0.25, 0.5, 0.75]) AS ages
    FROM filled
    GROUP BY species
) USING (species)
