-- uses: engineered_features, latest_intake_per_animal, classes
SELECT c.label, f.*
FROM engineered_features f
JOIN latest_intake_per_animal m USING (outcome_row)
JOIN classes c ON c.label = m.outcome_type
