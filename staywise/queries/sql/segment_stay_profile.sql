-- uses: cat_and_dog_stays
WITH segmented AS (SELECT *, intake_type AS segment FROM cat_and_dog_stays),
commonest AS (
    SELECT species, segment, trait, level, count(*) AS holders
    FROM segmented
    UNPIVOT (level FOR trait IN (
        intake_type, intake_condition, neuter_status, intake_age_group, primary_breed, sex, primary_color,
        duration_category
    ))
    GROUP BY species, segment, trait, level
    QUALIFY row_number() OVER (PARTITION BY species, segment, trait ORDER BY count(*) DESC, level) = 1
),
tops AS (
    SELECT species, segment, map(list(trait), list(level)) AS levels, map(list(trait), list(holders)) AS holders
    FROM commonest
    GROUP BY species, segment
)
SELECT
    species, segment, count(*) AS stays, 100e0 * count(*) / sum(count(*)) OVER (PARTITION BY species) AS ratio_pct,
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
    levels['sex'] AS top_sex,
    100e0 * holders['sex'] / count(*) AS top_sex_pct,
    levels['primary_color'] AS top_primary_color,
    100e0 * holders['primary_color'] / count(*) AS top_primary_color_pct,
    levels['duration_category'] AS top_duration_category,
    100e0 * holders['duration_category'] / count(*) AS top_duration_category_pct,
    100 * avg(has_name) AS has_name_pct,
    100 * avg(is_mixed_breed) AS is_mixed_breed_pct,
    avg(length_of_stay_days) AS mean_days,
    quantile_cont(length_of_stay_days, 0.5) AS median_days,
    quantile_cont(length_of_stay_days, 0.75) AS p75_days,
    quantile_cont(length_of_stay_days, 0.9) AS p90_days,
    100 * avg(long_stay_30) AS long_stay_30_pct,
    100 * avg(long_stay_60) AS long_stay_60_pct,
    100 * avg(long_stay_90) AS long_stay_90_pct
FROM segmented JOIN tops USING (species, segment)
GROUP BY species, segment, levels, holders
