WITH g AS (
    SELECT proposal, year, month, name_market, sum(cost) AS money, count(*) AS lines FROM items
    WHERE year IS NOT NULL AND month IS NOT NULL GROUP BY proposal, year, month, name_market
)
SELECT *, money / nullif(sum(money) OVER w, 0) * 100 AS share_money,
       lines / nullif(sum(lines) OVER w, 0) * 100 AS share_lines
FROM g WINDOW w AS (PARTITION BY proposal, year, month)
