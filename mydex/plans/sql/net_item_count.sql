-- Measures and statuses normalised, then each order's net item count.
WITH coerced AS (
    SELECT * REPLACE (coalesce(o_amount, 0) AS o_amount, coalesce(o_shipping, 0) AS o_shipping,
                      coalesce(o_payment, 0) AS o_payment, coalesce(o_saved, 0) AS o_saved,
                      coalesce(item_amount, 0) AS item_amount, coalesce(qty, 0) AS qty,
                      coalesce(price, 0) AS price, coalesce(option, '') AS option,
                      CASE WHEN status LIKE '%취소%' OR status LIKE '%반품%' OR status LIKE '%환불%' OR status LIKE '%품절%'
                           THEN 'cancel' ELSE status END AS status)
    FROM repair_leaf_category
)
SELECT *, CASE WHEN id IS NOT NULL AND date IS NOT NULL AND order_number IS NOT NULL
                   THEN (count(name) OVER w - sum(CASE WHEN status = 'cancel' THEN 1 ELSE 0 END) OVER w)::BIGINT
              END AS cnt_item
    FROM coerced
    WINDOW w AS (PARTITION BY proposal, id, date, order_number)
