-- uses: cat_and_dog_stays
WITH figures AS (
    SELECT
        species, primary_breed, count(*) AS stays, median(length_of_stay_days) AS median_days,
        100e0 * sum(long_stay_30) / count(*) AS long_stay_30_pct
    FROM cat_and_dog_stays
    GROUP BY ALL
),
scored AS (
    SELECT
        *,
        (
            dense_rank() OVER (PARTITION BY species ORDER BY round(long_stay_30_pct, 2) DESC)
            + dense_rank() OVER (PARTITION BY species ORDER BY round(median_days, 2) DESC)
        )::integer AS rank_score
    FROM figures
)
SELECT *, row_number() OVER by_risk::integer AS rank_no, row_number() OVER by_risk <= 2 AS is_candidate
FROM scored
WINDOW by_risk AS (
    PARTITION BY species ORDER BY rank_score, round(long_stay_30_pct, 2) DESC, round(median_days, 2) DESC, primary_breed
)
