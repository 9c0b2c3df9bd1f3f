-- The item table: kept lines projected.
SELECT proposal, year, month, id, name_market, order_number, cnt_item, o_payment, cost, price, qty,
       name, option, category1, category2, category3, category4, create_at
FROM kept_lines
