-- The calendar features of every time that occurs, null included.
-- uses: time_texts
SELECT DISTINCT
    moment AS intake_datetime,
    year(moment)::integer AS intake_year,
    month(moment)::integer AS intake_month,
    (isodow(moment) - 1)::integer AS intake_dayofweek,
    hour(moment)::integer AS intake_hour,
    (isodow(moment) >= 6)::integer AS intake_is_weekend,
    CASE
        WHEN month(moment) IN (12, 1, 2) THEN 'winter'
        WHEN month(moment) IN (3, 4, 5) THEN 'spring'
        WHEN month(moment) IN (6, 7, 8) THEN 'summer'
        WHEN month(moment) IN (9, 10, 11) THEN 'fall'
        ELSE 'Unknown'
    END AS intake_season
FROM time_texts
