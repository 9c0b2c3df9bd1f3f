-- Uncategorised copies dropped when a categorised or earlier copy exists.
SELECT * EXCLUDE (n_cat, rn) FROM (
        SELECT *,
               count(category1) OVER w AS n_cat,
               row_number() OVER (PARTITION BY proposal, id, name_market, date, order_number, name, option
                                  ORDER BY category1 IS NULL, sub_id, pos) AS rn
        FROM shopping_lines
        WINDOW w AS (PARTITION BY proposal, id, name_market, date, order_number, name, option))
    WHERE category1 IS NOT NULL OR (n_cat = 0 AND rn = 1)
