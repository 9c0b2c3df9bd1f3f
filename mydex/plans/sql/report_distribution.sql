-- Count, total, mean, min, quartiles (ranks from the report variables), median and max per scope.
WITH ranks AS (
    SELECT (SELECT CAST(arg_min(value, pos) AS DOUBLE) / 100 FROM report_variables
            WHERE model = 'shopping_section1' AND key = 'q1') AS q1,
           (SELECT CAST(arg_min(value, pos) AS DOUBLE) / 100 FROM report_variables
            WHERE model = 'shopping_section1' AND key = 'q3') AS q3
), long AS (
    SELECT request_id, year, month, cate, label, t.type, t.v
    FROM report_buyer_spend, LATERAL (VALUES ('소비금액', money), ('소비물품', CAST(item AS DOUBLE))) t(type, v)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY request_id, year, month, cate, label, type ORDER BY v) - 1 AS k,
           count(*) OVER (PARTITION BY request_id, year, month, cate, label, type) AS n
    FROM long
), at_rank AS (
    -- linear interpolation at position p × (n − 1) for each wanted p
    SELECT r.request_id, r.year, r.month, r.cate, r.label, r.type, p.name,
           sum(CASE WHEN r.k = floor(p.p * (r.n - 1)) THEN r.v * (1 - (p.p * (r.n - 1) - floor(p.p * (r.n - 1)))) ELSE 0 END)
         + sum(CASE WHEN r.k = floor(p.p * (r.n - 1)) + 1 THEN r.v * (p.p * (r.n - 1) - floor(p.p * (r.n - 1))) ELSE 0 END) AS q
    FROM ranked r, (SELECT 'q1' AS name, q1 AS p FROM ranks UNION ALL SELECT 'median', 0.5
                    UNION ALL SELECT 'q3', q3 FROM ranks) p
    GROUP BY ALL
), stats AS (
    SELECT request_id, year, month, cate, label, type, count(*) AS cnt_id, sum(v) AS total, avg(v) AS avg,
           min(v) AS min, max(v) AS max
    FROM long GROUP BY ALL
)
SELECT s.request_id, s.year, s.month, s.cate, s.label, s.type, s.cnt_id, s.total, s.avg, s.min,
       a1.q AS q1, a2.q AS median, a3.q AS q3, s.max
FROM stats s
JOIN at_rank a1 ON a1.name = 'q1' AND (a1.request_id, a1.year, a1.month, a1.cate, a1.label, a1.type)
                                  = (s.request_id, s.year, s.month, s.cate, s.label, s.type)
JOIN at_rank a2 ON a2.name = 'median' AND (a2.request_id, a2.year, a2.month, a2.cate, a2.label, a2.type)
                                  = (s.request_id, s.year, s.month, s.cate, s.label, s.type)
JOIN at_rank a3 ON a3.name = 'q3' AND (a3.request_id, a3.year, a3.month, a3.cate, a3.label, a3.type)
                                  = (s.request_id, s.year, s.month, s.cate, s.label, s.type)
