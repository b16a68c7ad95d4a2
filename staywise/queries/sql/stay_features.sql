-- uses: unpooled_stays, rare_breed_buckets
SELECT s.* REPLACE (coalesce(b.breed_after, s.primary_breed) AS primary_breed)
FROM unpooled_stays s
LEFT JOIN rare_breed_buckets b ON b.species = s.species AND b.breed_before = s.primary_breed
