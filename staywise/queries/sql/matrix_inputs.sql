-- One row per animal and model input: the input's place, and its number or its category level.
-- uses: encoded_features, labelled_features
SELECT
    is_arrival, row_id,
    NOT is_arrival AND row_id IN (SELECT outcome_row FROM labelled_features) AS is_fitted,
    unnest(range(18)) AS place,
    unnest([
        'has_name', 'age_days', 'intake_year', 'intake_month', 'intake_dayofweek', 'intake_hour',
        'intake_is_weekend', 'is_mixed_breed', 'breed_te_adoption', 'breed_te_died', 'breed_te_euthanasia',
        'breed_te_return_to_owner', 'breed_te_transfer',
        'animal_type', 'intake_season', 'sex', 'neuter_status', 'primary_color'
    ]) AS source_feature,
    unnest([
        has_name, age_days, intake_year, intake_month, intake_dayofweek, intake_hour,
        intake_is_weekend, is_mixed_breed, breed_te_adoption, breed_te_died, breed_te_euthanasia,
        breed_te_return_to_owner, breed_te_transfer
    ]) AS number,
    unnest(list_resize([]::varchar[], 13) || [animal_type, intake_season, sex, neuter_status, primary_color]) AS level
FROM encoded_features
