SELECT * FROM (
    SELECT proposal, year, month,
           CAST(row_number() OVER (PARTITION BY proposal, year, month ORDER BY money DESC, name) AS INT) AS rank,
           name, money, lines
    FROM (SELECT proposal, year, month, name, sum(cost) AS money, count(*) AS lines FROM items
          WHERE year IS NOT NULL AND month IS NOT NULL AND name IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
