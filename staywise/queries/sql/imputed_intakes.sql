-- uses: intake_ages
SELECT
    filled.*,
    (
        list_count([filled.age_days::varchar, filled.intake_type, filled.intake_condition, filled.sex_upon_intake,
            filled.animal_type])
        - list_count([a.age_days::varchar, i.intake_type, i.intake_condition, i.sex_upon_intake, i.animal_type])
    )::integer AS filled_cells
FROM (
    SELECT
        intake_row,
        coalesce(age_days, (SELECT median(age_days) FROM intake_ages)) AS age_days,
        coalesce(intake_type, (
            SELECT intake_type FROM intakes GROUP BY 1 ORDER BY count(intake_type) DESC, 1 LIMIT 1
        )) AS intake_type,
        coalesce(intake_condition, (
            SELECT intake_condition FROM intakes GROUP BY 1 ORDER BY count(intake_condition) DESC, 1 LIMIT 1
        )) AS intake_condition,
        coalesce(sex_upon_intake, (
            SELECT sex_upon_intake FROM intakes GROUP BY 1 ORDER BY count(sex_upon_intake) DESC, 1 LIMIT 1
        )) AS sex_upon_intake,
        coalesce(animal_type, (
            SELECT animal_type FROM intakes GROUP BY 1 ORDER BY count(animal_type) DESC, 1 LIMIT 1
        )) AS animal_type
    FROM intakes JOIN intake_ages USING (intake_row)
) AS filled
JOIN intakes i USING (intake_row)
JOIN intake_ages a USING (intake_row)
