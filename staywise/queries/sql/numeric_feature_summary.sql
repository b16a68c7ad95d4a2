-- uses: engineered_features, latest_intake_per_animal
SELECT
    feature, count(number) AS non_null, avg(number) AS mean_value, stddev_samp(number) AS std_value,
    min(number) AS min_value,
    quantile_cont(number, 0.25) AS q1, quantile_cont(number, 0.5) AS q2, quantile_cont(number, 0.75) AS q3,
    max(number) AS max_value
FROM (
    SELECT
        has_name, age_days, intake_year, intake_month, intake_dayofweek, intake_hour, intake_is_weekend,
        is_mixed_breed, epoch_us(intake_datetime) / 1e6 AS intake_datetime
    FROM engineered_features JOIN latest_intake_per_animal USING (outcome_row)
)
UNPIVOT INCLUDE NULLS (number FOR feature IN (COLUMNS(*)))
GROUP BY feature
