-- The test rows of each class by largest remainder.
-- uses: class_balance
SELECT
    label, class_no, row_count,
    whole + (row_number() OVER (ORDER BY remainder DESC, class_no) <= seats - sum(whole) OVER ())::integer AS tested
FROM (
    SELECT *, row_count * seats // all_rows AS whole, row_count * seats % all_rows AS remainder
    FROM (SELECT *, sum(row_count) OVER () AS all_rows, (sum(row_count) OVER () + 4) // 5 AS seats FROM class_balance)
)
