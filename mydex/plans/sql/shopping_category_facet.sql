SELECT proposal, category1, list_sort(list(DISTINCT category2) FILTER (WHERE category2 IS NOT NULL)) AS categories2
FROM items GROUP BY proposal, category1
