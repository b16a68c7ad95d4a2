-- uses: breed_outcome_crosstab
SELECT
    primary_breed,
    row_count,
    (adoption_rows + 50 * sum(adoption_rows) OVER () / sum(row_count) OVER ())
        / (row_count + 50) AS breed_te_adoption,
    (died_rows + 50 * sum(died_rows) OVER () / sum(row_count) OVER ())
        / (row_count + 50) AS breed_te_died,
    (euthanasia_rows + 50 * sum(euthanasia_rows) OVER () / sum(row_count) OVER ())
        / (row_count + 50) AS breed_te_euthanasia,
    (return_to_owner_rows + 50 * sum(return_to_owner_rows) OVER () / sum(row_count) OVER ())
        / (row_count + 50) AS breed_te_return_to_owner,
    (transfer_rows + 50 * sum(transfer_rows) OVER () / sum(row_count) OVER ())
        / (row_count + 50) AS breed_te_transfer
FROM breed_outcome_crosstab
