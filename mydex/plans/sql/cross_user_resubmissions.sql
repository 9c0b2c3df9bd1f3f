SELECT proposal, name_market, order_number, count(DISTINCT id) AS users, count(DISTINCT sub_id) AS submissions,
       max(create_at) AS newest_create_at
FROM shopping_lines WHERE order_number IS NOT NULL
GROUP BY proposal, name_market, order_number HAVING count(DISTINCT id) >= 2
