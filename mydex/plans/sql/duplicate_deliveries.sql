SELECT sub_id, count(*) AS copies, min(received_at) AS first_received
FROM submissions GROUP BY sub_id HAVING count(*) > 1
