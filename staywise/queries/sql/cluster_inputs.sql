-- One row per cat or dog stay and clustering input.
-- uses: cat_and_dog_stays
SELECT
    outcome_row, species, length_of_stay_days, duration_category,
    unnest(range(6)) AS place,
    unnest(['has_name', 'primary_breed', 'intake_type', 'intake_condition', 'neuter_status', 'intake_age_group'])
        AS feature,
    unnest([has_name::varchar, primary_breed, intake_type, intake_condition, neuter_status, intake_age_group]) AS level
FROM cat_and_dog_stays
