SELECT * FROM (
    SELECT proposal, id, order_number, o_payment, name, option, count(*) AS lines,
           coalesce(list_sort(list(DISTINCT status) FILTER (WHERE status IS NOT NULL)), []::VARCHAR[]) AS statuses,
           CASE WHEN id IS NULL OR order_number IS NULL OR name IS NULL THEN 'null_key'
                WHEN count(DISTINCT status) >= 2 THEN 'conflict'
                WHEN count(DISTINCT status) = 0 THEN 'no_status' END AS reason
    FROM status_input GROUP BY proposal, id, order_number, o_payment, name, option)
WHERE reason IS NOT NULL
