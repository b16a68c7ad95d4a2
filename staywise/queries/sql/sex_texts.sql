-- Every sex text, null included, split into sex and neuter status.
SELECT
    raw,
    CASE WHEN raw ILIKE '%female%' THEN 'Female' WHEN raw ILIKE '%male%' THEN 'Male' ELSE 'Unknown' END AS sex,
    CASE
        WHEN raw ILIKE '%neutered%' THEN 'Neutered'
        WHEN raw ILIKE '%spayed%' THEN 'Spayed'
        WHEN raw ILIKE '%intact%' THEN 'Intact'
        ELSE 'Unknown'
    END AS neuter_status,
    CASE neuter_status WHEN 'Spayed' THEN 'Neutered' ELSE neuter_status END AS merged_neuter_status
FROM (SELECT sex_upon_intake AS raw FROM intakes UNION SELECT sex_upon_intake FROM arrivals)
