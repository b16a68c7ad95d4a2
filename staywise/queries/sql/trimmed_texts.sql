-- Every id, name and category text, trimmed of Unicode white space; null if it is blank.
SELECT raw, nullif(regexp_replace(raw, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g'), '') AS trimmed
FROM (
    SELECT unnest([animal_id, animal_name, animal_type]) AS raw FROM outcomes
    UNION SELECT unnest([animal_id, intake_type, intake_condition]) FROM intakes
    UNION SELECT unnest([animal_name, animal_type]) FROM arrivals
)
