-- Order, buyer-month and buyer-lifetime rows with their category mix.
WITH order_rows AS (
    SELECT proposal, year, month, id, name_market, order_number, NULL::BIGINT AS cnt_order, cnt_item,
           sum(qty) AS sum_qty, sum(cost) AS sum_cost, o_saved + sum(item_amount) - sum(cost) AS o_saved,
           o_shipping, o_payment, create_at
    FROM kept_lines
    WHERE proposal IS NOT NULL AND year IS NOT NULL AND month IS NOT NULL AND id IS NOT NULL
      AND name_market IS NOT NULL AND order_number IS NOT NULL AND cnt_item IS NOT NULL
      AND o_payment IS NOT NULL AND o_shipping IS NOT NULL AND o_saved IS NOT NULL AND create_at IS NOT NULL
    GROUP BY proposal, year, month, id, name_market, order_number, cnt_item, o_payment, o_shipping, o_saved, create_at
), mix_order AS (
    SELECT proposal, year, month, id, order_number,
           string_agg(category1 || '(' || n || ')', '; ' ORDER BY category1) AS agg_c1
    FROM (SELECT proposal, year, month, id, order_number, category1, count(*) AS n FROM kept_lines
          WHERE year IS NOT NULL AND month IS NOT NULL AND id IS NOT NULL AND order_number IS NOT NULL
          GROUP BY ALL)
    GROUP BY ALL
), mix_month AS (
    SELECT proposal, year, month, id, string_agg(category1 || '(' || n || ')', '; ' ORDER BY category1) AS agg_c1
    FROM (SELECT proposal, year, month, id, category1, count(*) AS n FROM kept_lines
          WHERE year IS NOT NULL AND month IS NOT NULL AND id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), mix_life AS (
    SELECT proposal, id, string_agg(category1 || '(' || n || ')', '; ' ORDER BY category1) AS agg_c1
    FROM (SELECT proposal, id, category1, count(*) AS n FROM kept_lines WHERE id IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), month_rows AS (
    SELECT proposal, year, month, id, '월합계' AS name_market, month || '월 합계' AS order_number,
           count(*) AS cnt_order, sum(cnt_item) AS cnt_item, sum(sum_qty) AS sum_qty, sum(sum_cost) AS sum_cost,
           sum(o_saved) AS o_saved, sum(o_shipping) AS o_shipping, sum(o_payment) AS o_payment, '월합계' AS create_at
    FROM order_rows GROUP BY proposal, year, month, id
), life_rows AS (
    SELECT proposal, '0000' AS year, '00' AS month, id, '기간총계' AS name_market, '기간총계' AS order_number,
           count(*) AS cnt_order, sum(cnt_item) AS cnt_item, sum(sum_qty) AS sum_qty, sum(sum_cost) AS sum_cost,
           sum(o_saved) AS o_saved, sum(o_shipping) AS o_shipping, sum(o_payment) AS o_payment, '기간총계' AS create_at
    FROM order_rows GROUP BY proposal, id
)
SELECT o.proposal, o.year, o.month, o.id, o.name_market, o.order_number, o.cnt_order, o.cnt_item, o.sum_qty,
       o.sum_cost, o.o_saved, o.o_shipping, o.o_payment, m.agg_c1, o.create_at
FROM order_rows o LEFT JOIN mix_order m USING (proposal, year, month, id, order_number)
UNION ALL
SELECT r.proposal, r.year, r.month, r.id, r.name_market, r.order_number, r.cnt_order, r.cnt_item, r.sum_qty,
       r.sum_cost, r.o_saved, r.o_shipping, r.o_payment, m.agg_c1, r.create_at
FROM month_rows r LEFT JOIN mix_month m USING (proposal, year, month, id)
UNION ALL
SELECT r.proposal, r.year, r.month, r.id, r.name_market, r.order_number, r.cnt_order, r.cnt_item, r.sum_qty,
       r.sum_cost, r.o_saved, r.o_shipping, r.o_payment, m.agg_c1, r.create_at
FROM life_rows r LEFT JOIN mix_life m USING (proposal, id)
