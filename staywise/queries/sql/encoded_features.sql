-- The features of merged animals and arrivals with their breed encoding, or the priors for an unseen breed.
-- uses: animal_features, breed_target_encoding, class_balance
SELECT
    f.*,
    e.row_count IS NOT NULL AS is_seen,
    coalesce(e.breed_te_adoption, (SELECT share_pct / 100 FROM class_balance WHERE label = 'Adoption'))
        AS breed_te_adoption,
    coalesce(e.breed_te_died, (SELECT share_pct / 100 FROM class_balance WHERE label = 'Died'))
        AS breed_te_died,
    coalesce(e.breed_te_euthanasia, (SELECT share_pct / 100 FROM class_balance WHERE label = 'Euthanasia'))
        AS breed_te_euthanasia,
    coalesce(e.breed_te_return_to_owner, (SELECT share_pct / 100 FROM class_balance WHERE label = 'Return_to_owner'))
        AS breed_te_return_to_owner,
    coalesce(e.breed_te_transfer, (SELECT share_pct / 100 FROM class_balance WHERE label = 'Transfer'))
        AS breed_te_transfer
FROM animal_features f LEFT JOIN breed_target_encoding e USING (primary_breed)
