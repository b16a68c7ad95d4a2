-- uses: cat_and_dog_stays
WITH grouped AS (
    SELECT * REPLACE (coalesce(outcome_type, 'Unknown') AS outcome_type), intake_age_group AS life_stage
    FROM cat_and_dog_stays
),
commonest AS (
    SELECT species, life_stage, trait, level, count(*) AS holders
    FROM grouped
    UNPIVOT (level FOR trait IN (
        intake_type, intake_condition, neuter_status, intake_age_group, primary_breed, outcome_type
    ))
    GROUP BY species, life_stage, trait, level
    QUALIFY row_number() OVER (PARTITION BY species, life_stage, trait ORDER BY count(*) DESC, level) = 1
),
tops AS (
    SELECT species, life_stage, map(list(trait), list(level)) AS levels, map(list(trait), list(holders)) AS holders
    FROM commonest
    GROUP BY species, life_stage
)
SELECT
    species, life_stage AS intake_age_group, count(*) AS stays,
    100e0 * count(*) / sum(count(*)) OVER (PARTITION BY species) AS ratio_pct,
    levels['intake_type'] AS top_intake_type,
    100e0 * holders['intake_type'] / count(*) AS top_intake_type_pct,
    levels['intake_condition'] AS top_intake_condition,
    100e0 * holders['intake_condition'] / count(*) AS top_intake_condition_pct,
    levels['neuter_status'] AS top_neuter_status,
    100e0 * holders['neuter_status'] / count(*) AS top_neuter_status_pct,
    levels['intake_age_group'] AS top_intake_age_group,
    100e0 * holders['intake_age_group'] / count(*) AS top_intake_age_group_pct,
    levels['primary_breed'] AS top_primary_breed,
    100e0 * holders['primary_breed'] / count(*) AS top_primary_breed_pct,
    100 * avg(has_name) AS has_name_pct,
    avg(length_of_stay_days) AS mean_days,
    quantile_cont(length_of_stay_days, 0.5) AS median_days,
    quantile_cont(length_of_stay_days, 0.75) AS p75_days,
    quantile_cont(length_of_stay_days, 0.9) AS p90_days,
    100 * avg(long_stay_30) AS long_stay_30_pct,
    100 * avg(long_stay_60) AS long_stay_60_pct,
    levels['outcome_type'] AS top_outcome_type,
    100e0 * holders['outcome_type'] / count(*) AS top_outcome_type_pct,
    100e0 * count_if(outcome_type = 'Adoption') / count(*) AS adoption_pct,
    100e0 * count_if(outcome_type = 'Died') / count(*) AS died_pct,
    100e0 * count_if(outcome_type = 'Euthanasia') / count(*) AS euthanasia_pct,
    100e0 * count_if(outcome_type = 'Return_to_owner') / count(*) AS return_to_owner_pct,
    100e0 * count_if(outcome_type = 'Transfer') / count(*) AS transfer_pct
FROM grouped JOIN tops USING (species, life_stage)
GROUP BY species, life_stage, levels, holders
