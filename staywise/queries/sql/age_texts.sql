-- Every age text, null included, in days and as a life stage.
SELECT
    raw,
    regexp_extract(
        lower(trim(regexp_replace(raw, '[\s\v\x{85}\pZ]+', ' ', 'g'))),
        '^([0-9]+) (day|week|month|year)s?$',
        ['amount', 'unit']
    ) AS parts,
    try_cast(parts['amount'] AS double)
        * CASE parts['unit'] WHEN 'day' THEN 1 WHEN 'week' THEN 7 WHEN 'month' THEN 30 ELSE 365 END AS age_days,
    CASE
        WHEN age_days IS NULL THEN 'Unknown'
        WHEN age_days <= 180 THEN 'baby'
        WHEN age_days <= 730 THEN 'young'
        WHEN age_days <= 2555 THEN 'adult'
        ELSE 'senior'
    END AS age_group
FROM (SELECT age_upon_intake AS raw FROM intakes UNION SELECT age_upon_intake FROM arrivals)
