-- One row per text cell of the outcomes, nulls included.
SELECT column_name, cell
FROM (SELECT * EXCLUDE (outcome_row, received_at) FROM outcomes)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
