SELECT proposal, year, month, category1, category2, count(DISTINCT id) AS buyers, sum(cost) AS money,
       count(*) AS lines, sum(qty) AS qty
FROM items GROUP BY proposal, year, month, category1, category2
