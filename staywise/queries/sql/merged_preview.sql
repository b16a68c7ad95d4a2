-- uses: latest_intake_per_animal
SELECT * FROM latest_intake_per_animal ORDER BY outcome_row LIMIT 5
