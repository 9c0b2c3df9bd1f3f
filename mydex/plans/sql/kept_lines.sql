-- Lines kept for the marts: cancelled lines dropped, year, month and cost added.
SELECT *, substr(date, 1, 4) AS year, substr(date, 6, 2) AS month, price * qty AS cost
FROM classified_lines WHERE status IS DISTINCT FROM 'cancel'
