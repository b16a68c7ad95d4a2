-- uses: sex_texts
SELECT intake_row, sex, neuter_status, merged_neuter_status
FROM intakes JOIN sex_texts ON raw IS NOT DISTINCT FROM sex_upon_intake
