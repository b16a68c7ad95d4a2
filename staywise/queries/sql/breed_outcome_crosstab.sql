-- uses: labelled_features
SELECT
    primary_breed,
    count(*) FILTER (label = 'Adoption') AS adoption_rows,
    count(*) FILTER (label = 'Died') AS died_rows,
    count(*) FILTER (label = 'Euthanasia') AS euthanasia_rows,
    count(*) FILTER (label = 'Return_to_owner') AS return_to_owner_rows,
    count(*) FILTER (label = 'Transfer') AS transfer_rows,
    count(*) AS row_count
FROM labelled_features
GROUP BY primary_breed
