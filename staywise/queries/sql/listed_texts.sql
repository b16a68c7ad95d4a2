-- Every breed and color text, null included, reduced to its primary value.
SELECT
    raw,
    regexp_replace(split_part(raw, '/', 1), '^[\s\v\x{85}\pZ]+|[\s\v\x{85}\pZ]+$', '', 'g') AS first_listed,
    coalesce(nullif(first_listed, ''), 'Unknown') AS primary_color,
    coalesce(nullif(regexp_replace(first_listed, '(?i)[\s\v\x{85}\pZ]+mix$', ''), ''), 'Unknown') AS primary_breed,
    coalesce(raw LIKE '%/%' OR raw ILIKE '%mix%', false)::integer AS is_mixed_breed
FROM (
    SELECT unnest([breed, color]) AS raw FROM outcomes
    UNION SELECT unnest([breed, color]) FROM intakes
    UNION SELECT unnest([breed, color]) FROM arrivals
)
