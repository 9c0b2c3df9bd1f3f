SELECT name_market, substr(date, 1, 4) AS year, substr(date, 6, 2) AS month, count(*) AS lines,
       count(*) FILTER (WHERE status LIKE '%취소%' OR status LIKE '%반품%' OR status LIKE '%환불%'
                        OR status LIKE '%품절%' OR status = 'cancel') AS cancelled,
       cancelled / lines AS rate
FROM shopping_lines WHERE date IS NOT NULL GROUP BY ALL
