-- Of all pairs of an outcome and an earlier intake, each animal's latest.
-- uses: time_texts, trimmed_texts
SELECT
    o.animal_id, o.outcome_row, i.intake_row, o.animal_name, o.outcome_type, o.outcome_subtype, o.animal_type,
    o.breed, o.color, i.sex_upon_intake, i.age_upon_intake, i.moment AS intake_datetime
FROM (SELECT outcomes.*, moment FROM outcomes JOIN time_texts ON raw = datetime) AS o
JOIN (SELECT intakes.*, moment FROM intakes JOIN time_texts ON raw = datetime) AS i
    ON i.animal_id = o.animal_id AND i.moment <= o.moment
WHERE o.animal_id IN (SELECT raw FROM trimmed_texts WHERE trimmed IS NOT NULL)
QUALIFY row_number() OVER (
    PARTITION BY o.animal_id ORDER BY i.moment DESC, o.moment DESC, o.outcome_row DESC, i.intake_row DESC
) = 1
