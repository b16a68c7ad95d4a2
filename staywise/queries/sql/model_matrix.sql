-- uses: matrix_rows, labelled_features
SELECT outcome_row, label, features FROM matrix_rows JOIN labelled_features ON row_id = outcome_row AND NOT is_arrival
