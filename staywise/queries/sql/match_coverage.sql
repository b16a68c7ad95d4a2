-- uses: enriched_stays, latest_intake_per_animal
SELECT
    outcome_rows, merged_rows, outcome_rows - merged_rows AS dropped_rows,
    100e0 * dropped_rows / nullif(outcome_rows, 0) AS dropped_pct,
    matched_stays, outcome_rows - matched_stays AS unmatched_outcomes, cat_dog_stays
FROM (
    SELECT
        count(*) AS outcome_rows,
        (SELECT count(*) FROM latest_intake_per_animal) AS merged_rows,
        count(intake_row) AS matched_stays,
        count(intake_row) FILTER (animal_type IN ('Cat', 'Dog')) AS cat_dog_stays
    FROM enriched_stays
)
