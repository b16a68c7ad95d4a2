-- uses: animal_features
SELECT row_id AS arrival_id, * EXCLUDE (is_arrival, row_id) FROM animal_features WHERE is_arrival
