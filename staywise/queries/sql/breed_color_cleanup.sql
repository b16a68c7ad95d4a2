-- uses: listed_texts
SELECT o.outcome_row, b.primary_breed, b.is_mixed_breed, c.primary_color
FROM outcomes o
JOIN listed_texts b ON b.raw IS NOT DISTINCT FROM o.breed
JOIN listed_texts c ON c.raw IS NOT DISTINCT FROM o.color
