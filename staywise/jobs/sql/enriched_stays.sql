-- Every outcome with the animal's latest intake at or before it.
-- uses: time_texts, trimmed_texts
SELECT
    o.* EXCLUDE (received_at),
    i.intake_row,
    m.came_at AS intake_datetime,
    i.intake_type AS intake_intake_type,
    i.intake_condition AS intake_intake_condition,
    i.sex_upon_intake AS intake_sex_upon_intake,
    i.age_upon_intake AS intake_age_upon_intake,
    i.animal_type AS intake_animal_type,
    i.breed AS intake_breed,
    i.color AS intake_color,
    i.found_location AS intake_found_location,
    (epoch_us(m.left_at) - epoch_us(m.came_at)) / 1e6 / 86400 AS length_of_stay_days,
    length_of_stay_days * 24 AS length_of_stay_hours,
    CASE
        WHEN length_of_stay_days <= 1 THEN '<=1 day'
        WHEN length_of_stay_days <= 7 THEN '1-7 days'
        WHEN length_of_stay_days <= 30 THEN '7-30 days'
        WHEN length_of_stay_days <= 90 THEN '30-90 days'
        WHEN length_of_stay_days <= 180 THEN '90-180 days'
        WHEN length_of_stay_days > 180 THEN '>180 days'
    END AS length_of_stay_bin
FROM outcomes o
LEFT JOIN (
    SELECT outcome_row, intake_row, left_at, came_at
    FROM (
        SELECT outcome_row, trimmed AS animal, moment AS left_at
        FROM outcomes JOIN trimmed_texts a ON a.raw = animal_id JOIN time_texts t ON t.raw = datetime
    )
    JOIN (
        SELECT intake_row, trimmed AS animal, moment AS came_at
        FROM intakes JOIN trimmed_texts a ON a.raw = animal_id JOIN time_texts t ON t.raw = datetime
    ) USING (animal)
    WHERE came_at <= left_at
    QUALIFY row_number() OVER (PARTITION BY outcome_row ORDER BY came_at DESC, intake_row DESC) = 1
) AS m ON m.outcome_row = o.outcome_row
LEFT JOIN intakes i ON i.intake_row = m.intake_row
