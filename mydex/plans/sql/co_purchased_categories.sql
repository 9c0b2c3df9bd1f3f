WITH o AS (
    SELECT DISTINCT proposal, id, order_number, name_market, category1 FROM items
    WHERE id IS NOT NULL AND order_number IS NOT NULL
)
SELECT a.category1 AS category_a, b.category1 AS category_b, count(*) AS orders, count(DISTINCT a.id) AS buyers
FROM o a JOIN o b ON a.proposal = b.proposal AND a.id = b.id AND a.order_number = b.order_number
     AND a.name_market IS NOT DISTINCT FROM b.name_market AND a.category1 < b.category1
GROUP BY a.category1, b.category1
