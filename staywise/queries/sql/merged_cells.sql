-- One row per cell of the classification table, nulls included.
-- uses: latest_intake_per_animal
SELECT column_name, cell
FROM (SELECT COLUMNS(*)::varchar FROM latest_intake_per_animal)
UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
