-- Market names replaced by their exact alias.
SELECT u.* REPLACE (coalesce(a.name_market, u.name_market) AS name_market)
    FROM drop_status_conflicts u LEFT JOIN market_aliases a ON a.keyword = u.name_market
