-- uses: encoded_features
SELECT row_id AS arrival_id, primary_breed, is_seen, COLUMNS('^breed_te_') FROM encoded_features WHERE is_arrival
