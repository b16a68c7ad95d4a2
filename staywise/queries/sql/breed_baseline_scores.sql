-- Per class, the scores of predicting each breed's likeliest class.
-- uses: breed_target_encoding, labelled_features, classes
WITH guesses AS (
    SELECT label, list_position([rate >= list_max(rates) - 1e-12 FOR rate IN rates], true) - 1 AS guess
    FROM labelled_features
    JOIN (SELECT primary_breed, list_value(*COLUMNS('^breed_te_')) AS rates FROM breed_target_encoding)
        USING (primary_breed)
)
SELECT
    label, support, predicted_as, hits,
    coalesce(hits / nullif((SELECT count(*) FROM guesses WHERE guess = class_no), 0), 0) AS precision_score,
    coalesce(hits / nullif(support, 0), 0) AS recall_score
FROM (
    SELECT
        label, class_no, count(guess) AS support, count(*) FILTER (guess = class_no) AS hits,
        [
            count(*) FILTER (guess = 0), count(*) FILTER (guess = 1), count(*) FILTER (guess = 2),
            count(*) FILTER (guess = 3), count(*) FILTER (guess = 4)
        ] AS predicted_as
    FROM classes LEFT JOIN guesses USING (label)
    GROUP BY label, class_no
)
