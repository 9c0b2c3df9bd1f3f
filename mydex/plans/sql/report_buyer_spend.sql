-- Each buyer's money and items per request, year and scope in the focus month.
WITH req AS (
    SELECT request_id, proposal, lpad(month, 2, '0') AS month, cate1, cate2 FROM report_requests
), cate0 AS (
    SELECT r.request_id, o.year, o.month, 'cate0' AS cate, '전체' AS label, o.id,
           o.o_payment AS money, o.cnt_item AS item
    FROM orders o JOIN req r ON o.proposal = r.proposal AND o.month = r.month
    WHERE o.name_market = '월합계' AND o.id IS NOT NULL
), scoped AS (
    SELECT r.request_id, i.year, i.month, s.cate, s.label, i.id, i.cost
    FROM items i JOIN req r ON i.proposal = r.proposal AND i.month = r.month,
         LATERAL (VALUES ('cate1', r.cate1, i.category1 = r.cate1),
                         ('cate2', r.cate2, i.category1 = r.cate1 AND i.category2 = r.cate2)) s(cate, label, inside)
    WHERE s.inside AND i.id IS NOT NULL
)
SELECT * FROM cate0
UNION ALL
SELECT request_id, year, month, cate, label, id, sum(cost) AS money, count(*) AS item
FROM scoped GROUP BY request_id, year, month, cate, label, id
