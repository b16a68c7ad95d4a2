-- uses: cat_and_dog_stays
WITH counted AS (
    SELECT species, intake_age_group, dimension, category, count(*) AS stays
    FROM (SELECT species, intake_age_group, duration_category AS duration, outcome_type AS outcome FROM cat_and_dog_stays)
    UNPIVOT (category FOR dimension IN (duration, outcome))
    GROUP BY ALL
),
categories AS (
    SELECT species, dimension, category FROM counted
    UNION
    SELECT species, 'duration', unnest(['<=1 day', '1-7 days', '7-30 days', '30-90 days', '90-180 days', '>180 days'])
    FROM counted
)
SELECT
    species, intake_age_group, dimension, category,
    coalesce(counted.stays, 0) AS stays, 100e0 * coalesce(counted.stays, 0) / group_stays AS share_pct
FROM (SELECT species, intake_age_group, dimension, sum(stays) AS group_stays FROM counted GROUP BY ALL)
JOIN categories USING (species, dimension)
LEFT JOIN counted USING (species, intake_age_group, dimension, category)
