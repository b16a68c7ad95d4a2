-- An earlier outcome's match has changed exactly if its best intake was received after the first load.
-- uses: enriched_stays
SELECT
    s.outcome_row, s.intake_row, s.intake_datetime, s.length_of_stay_days, s.length_of_stay_bin,
    CASE
        WHEN o.received_at >= timestamp '2024-01-01' THEN 'inserted'
        WHEN i.received_at >= timestamp '2024-01-01' THEN 'updated'
        ELSE 'unchanged'
    END AS change_kind
FROM enriched_stays s
JOIN outcomes o ON o.outcome_row = s.outcome_row
LEFT JOIN intakes i ON i.intake_row = s.intake_row
