-- Counts and smoothed class rates per breed over all outcomes, matched or not.
-- uses: breed_color_cleanup, classes
SELECT
    *,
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
FROM (
    SELECT
        primary_breed,
        count(*) FILTER (label = 'Adoption') AS adoption_rows,
        count(*) FILTER (label = 'Died') AS died_rows,
        count(*) FILTER (label = 'Euthanasia') AS euthanasia_rows,
        count(*) FILTER (label = 'Return_to_owner') AS return_to_owner_rows,
        count(*) FILTER (label = 'Transfer') AS transfer_rows,
        count(*) AS row_count
    FROM outcomes JOIN breed_color_cleanup USING (outcome_row) JOIN classes ON label = outcome_type
    GROUP BY primary_breed
)
