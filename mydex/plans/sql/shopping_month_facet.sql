SELECT proposal, list_sort(list(DISTINCT month) FILTER (WHERE month IS NOT NULL)) AS months
FROM items GROUP BY proposal
