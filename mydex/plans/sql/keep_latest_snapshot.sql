-- Newest snapshot of each order line across users.
SELECT * EXCLUDE (newest) FROM (
        SELECT *, max(create_at) OVER (PARTITION BY proposal, order_number, name_market, name, option) AS newest
        FROM dedup_uncategorized_lines)
    WHERE create_at IS NULL OR create_at = newest
