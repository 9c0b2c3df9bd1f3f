-- Lines of groups with exactly one status, after cancelled orders are dropped.
SELECT * EXCLUDE (lo, hi) FROM (
        SELECT *, min(status) OVER w AS lo, max(status) OVER w AS hi
        FROM status_input WHERE id IS NOT NULL AND order_number IS NOT NULL AND name IS NOT NULL
        WINDOW w AS (PARTITION BY proposal, id, order_number, o_payment, name, option))
    WHERE lo IS NOT NULL AND lo = hi
