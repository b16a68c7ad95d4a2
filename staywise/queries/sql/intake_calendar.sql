-- uses: time_texts, calendar
SELECT i.intake_row, c.*
FROM intakes i
JOIN time_texts t ON t.raw IS NOT DISTINCT FROM i.datetime
JOIN calendar c ON c.intake_datetime IS NOT DISTINCT FROM t.moment
