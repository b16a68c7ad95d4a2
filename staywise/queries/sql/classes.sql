-- The outcome classes in class order.
SELECT *
FROM (
    VALUES ('Adoption', 0), ('Died', 1), ('Euthanasia', 2), ('Return_to_owner', 3), ('Transfer', 4)
) AS listed (label, class_no)
