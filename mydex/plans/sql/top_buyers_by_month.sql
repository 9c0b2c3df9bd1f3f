SELECT * FROM (
    SELECT proposal, year, month,
           CAST(row_number() OVER (PARTITION BY proposal, year, month ORDER BY o_payment DESC, id) AS INT) AS rank,
           id, o_payment, cnt_order, cnt_item
    FROM orders WHERE name_market = '월합계')
WHERE rank <= 10
