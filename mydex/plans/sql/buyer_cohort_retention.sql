WITH m AS (
    SELECT DISTINCT proposal, id, year, month FROM orders
    WHERE name_market = '월합계' AND regexp_full_match(year, '[0-9]+') AND regexp_full_match(month, '0[1-9]|1[0-2]')
), c AS (
    SELECT *, min(year || '-' || month) OVER (PARTITION BY proposal, id) AS cohort FROM m
), s AS (
    SELECT proposal, id, substr(cohort, 1, strpos(cohort, '-') - 1) AS cohort_year,
           substr(cohort, strpos(cohort, '-') + 1) AS cohort_month, year, month FROM c
), t AS (
    SELECT proposal, id, cohort_year, cohort_month,
           CAST(12 * (CAST(year AS INT) - CAST(cohort_year AS INT)) + CAST(month AS INT) - CAST(cohort_month AS INT) AS INT) AS months_since
    FROM s
), size AS (
    SELECT proposal, cohort_year, cohort_month, count(DISTINCT id) AS cohort_size FROM t
    WHERE months_since = 0 GROUP BY ALL
)
SELECT t.proposal, t.cohort_year, t.cohort_month, t.months_since, count(DISTINCT t.id) AS active,
       any_value(size.cohort_size) AS cohort_size, count(DISTINCT t.id) / any_value(size.cohort_size) AS rate
FROM t JOIN size USING (proposal, cohort_year, cohort_month)
GROUP BY t.proposal, t.cohort_year, t.cohort_month, t.months_since
