-- Money and item shares per scope by category, by market and in total.
WITH req AS (
    SELECT request_id, proposal, lpad(month, 2, '0') AS month, cate1, cate2 FROM report_requests
), scoped AS (
    SELECT r.request_id, i.year, i.month, s.cate, i.category1, i.category4, i.name_market, i.cost
    FROM items i JOIN req r ON i.proposal = r.proposal AND i.month = r.month,
         LATERAL (VALUES ('cate0', true), ('cate1', i.category1 = r.cate1),
                         ('cate2', i.category1 = r.cate1 AND i.category2 = r.cate2)) s(cate, inside)
    WHERE s.inside
), tagged AS (
    SELECT request_id, year, month, cost, g.cate, g.word
    FROM scoped, LATERAL (VALUES
        (scoped.cate || CASE WHEN scoped.cate = 'cate0' THEN '_c1' ELSE '_c4' END,
         CASE WHEN scoped.cate = 'cate0' THEN category1 ELSE category4 END),
        (scoped.cate || '_market', name_market),
        (scoped.cate || '_total', '전체')) g(cate, word)
), agg AS (
    SELECT request_id, year, month, cate, word, sum(cost) AS money, count(*) AS item
    FROM tagged GROUP BY request_id, year, month, cate, word
)
SELECT request_id, year, month, cate, word,
       money, money / nullif(max(money) OVER w, 0) * 100 AS share_money,
       item, item / nullif(max(item) OVER w, 0) * 100 AS share_item
FROM agg WINDOW w AS (PARTITION BY request_id, cate)
