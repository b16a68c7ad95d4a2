-- uses: age_texts
SELECT intake_row, age_days, age_group
FROM intakes JOIN age_texts ON raw IS NOT DISTINCT FROM age_upon_intake
