-- The features of every matched stay, before rare breeds are pooled.
-- uses: enriched_stays, trimmed_texts, age_texts, sex_texts, listed_texts
SELECT
    e.outcome_row, e.animal_type AS species, e.outcome_type,
    (n.trimmed IS NOT NULL)::integer AS has_name,
    b.primary_breed,
    coalesce(t.trimmed, 'Unknown') AS intake_type,
    coalesce(h.trimmed, 'Unknown') AS intake_condition,
    s.merged_neuter_status AS neuter_status,
    a.age_group AS intake_age_group, a.age_days AS intake_age_days,
    s.sex, c.primary_color, b.is_mixed_breed,
    e.length_of_stay_days, e.length_of_stay_bin AS duration_category,
    (e.length_of_stay_days > 30)::integer AS long_stay_30,
    (e.length_of_stay_days > 60)::integer AS long_stay_60,
    (e.length_of_stay_days > 90)::integer AS long_stay_90
FROM enriched_stays e
LEFT JOIN trimmed_texts n ON n.raw = e.animal_name
LEFT JOIN trimmed_texts t ON t.raw = e.intake_intake_type
LEFT JOIN trimmed_texts h ON h.raw = e.intake_intake_condition
JOIN age_texts a ON a.raw IS NOT DISTINCT FROM e.intake_age_upon_intake
JOIN sex_texts s ON s.raw IS NOT DISTINCT FROM e.intake_sex_upon_intake
JOIN listed_texts b ON b.raw IS NOT DISTINCT FROM coalesce(e.intake_breed, e.breed)
JOIN listed_texts c ON c.raw IS NOT DISTINCT FROM coalesce(e.intake_color, e.color)
WHERE e.intake_row IS NOT NULL
