SELECT proposal, id, name, count(DISTINCT (year, month)) AS months, count(*) AS lines, sum(cost) AS money
FROM items WHERE id IS NOT NULL AND name IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL
GROUP BY proposal, id, name HAVING count(DISTINCT (year, month)) >= 2
