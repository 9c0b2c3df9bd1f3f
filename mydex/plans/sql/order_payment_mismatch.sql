WITH z AS (
    SELECT sub_id, pos, name_market, order_number, coalesce(o_payment, 0) AS o_payment,
           coalesce(o_shipping, 0) AS o_shipping, coalesce(o_saved, 0) AS o_saved,
           coalesce(item_amount, 0) AS item_amount
    FROM shopping_lines
), g AS (
    SELECT sub_id, name_market, order_number,
           arg_min(o_payment, pos) AS o_payment,
           sum(item_amount) + arg_min(o_shipping, pos) - arg_min(o_saved, pos) AS expected
    FROM z GROUP BY sub_id, name_market, order_number
)
SELECT *, o_payment - expected AS diff FROM g WHERE abs(o_payment - expected) > 0.5
