SELECT proposal, id, year, month, o_payment AS paid,
       lag(year) OVER w AS prev_year, lag(month) OVER w AS prev_month, lag(o_payment) OVER w AS prev_paid,
       o_payment - lag(o_payment) OVER w AS change
FROM orders WHERE name_market = '월합계'
WINDOW w AS (PARTITION BY proposal, id ORDER BY year, month)
