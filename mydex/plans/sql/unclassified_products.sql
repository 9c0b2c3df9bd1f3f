SELECT proposal, name, count(*) AS lines, count(DISTINCT id) AS buyers, sum(cost) AS money
FROM items WHERE category1 = '미분류' GROUP BY proposal, name
