-- Every time text with the time that it names; null if it is unreadable.
SELECT raw, CASE WHEN year(parsed) BETWEEN 1678 AND 2261 THEN parsed END AS moment
FROM (
    SELECT
        raw,
        regexp_replace(raw, '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS trimmed,
        CASE
            WHEN regexp_full_match(trimmed, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)?')
                THEN try_cast(trimmed AS timestamp)
            WHEN regexp_full_match(trimmed, '\d\d/\d\d/\d{4} (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M')
                THEN try_strptime(trimmed, '%m/%d/%Y %I:%M:%S %p')
        END AS parsed
    FROM (SELECT datetime AS raw FROM outcomes UNION SELECT datetime FROM intakes UNION SELECT datetime FROM arrivals)
)
