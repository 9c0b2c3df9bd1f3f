SELECT proposal, year, month, id, order_number,
       string_agg(category1 || '(' || n || ')', '; ' ORDER BY category1) AS agg_c1
FROM (SELECT proposal, year, month, id, order_number, category1, count(*) AS n FROM items
      WHERE year IS NOT NULL AND month IS NOT NULL AND id IS NOT NULL AND order_number IS NOT NULL
      GROUP BY ALL)
GROUP BY proposal, year, month, id, order_number
