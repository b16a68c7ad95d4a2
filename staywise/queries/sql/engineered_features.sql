-- uses: animal_features
SELECT row_id AS outcome_row, * EXCLUDE (is_arrival, row_id) FROM animal_features WHERE NOT is_arrival
