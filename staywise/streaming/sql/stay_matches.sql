-- uses: enriched_stays
SELECT outcome_row, animal_id, intake_row, intake_datetime, length_of_stay_days, length_of_stay_bin
FROM enriched_stays
