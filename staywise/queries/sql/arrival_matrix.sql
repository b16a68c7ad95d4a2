-- uses: matrix_rows
SELECT row_id AS arrival_id, features, unseen_features FROM matrix_rows WHERE is_arrival
