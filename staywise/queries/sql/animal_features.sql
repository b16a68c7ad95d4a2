-- The fourteen features of the merged animals and of the arrivals.
-- uses: latest_intake_per_animal, time_texts, trimmed_texts, calendar, age_texts, sex_texts, listed_texts
SELECT
    r.is_arrival, r.row_id,
    (n.trimmed IS NOT NULL)::integer AS has_name,
    a.age_days, d.intake_year, d.intake_month, d.intake_dayofweek, d.intake_hour, d.intake_is_weekend,
    b.is_mixed_breed,
    coalesce(t.trimmed, 'Unknown') AS animal_type,
    d.intake_season, s.sex, s.neuter_status, b.primary_breed, c.primary_color
FROM (
    SELECT false AS is_arrival, outcome_row AS row_id, * FROM latest_intake_per_animal
    UNION BY NAME
    SELECT true AS is_arrival, arrival_id AS row_id, moment AS intake_datetime, arrivals.*
    FROM arrivals LEFT JOIN time_texts ON raw = datetime
) AS r
LEFT JOIN trimmed_texts n ON n.raw = r.animal_name
LEFT JOIN trimmed_texts t ON t.raw = r.animal_type
JOIN calendar d ON d.intake_datetime IS NOT DISTINCT FROM r.intake_datetime
JOIN age_texts a ON a.raw IS NOT DISTINCT FROM r.age_upon_intake
JOIN sex_texts s ON s.raw IS NOT DISTINCT FROM r.sex_upon_intake
JOIN listed_texts b ON b.raw IS NOT DISTINCT FROM r.breed
JOIN listed_texts c ON c.raw IS NOT DISTINCT FROM r.color
