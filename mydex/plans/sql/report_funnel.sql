-- Buyers, money and items per scope with ratios to the previous scope row of the request.
WITH g AS (
    SELECT request_id, year, month, cate, label, count(id) AS buyers, sum(money) AS money, sum(item) AS item
    FROM report_buyer_spend GROUP BY request_id, year, month, cate, label
)
SELECT request_id, year, month, cate, label,
       buyers, buyers / nullif(lag(buyers) OVER w, 0) * 100 AS per_id,
       money, money / nullif(lag(money) OVER w, 0) * 100 AS per_money,
       item, item / nullif(lag(item) OVER w, 0) * 100 AS per_item
FROM g WINDOW w AS (PARTITION BY request_id ORDER BY year, month, cate, label)
