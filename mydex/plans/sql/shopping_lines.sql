-- Market purchase lines of distinct, valid deliveries, one row per order detail.
WITH deliveries AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sub_id ORDER BY received_at) AS copy_no
                   FROM submissions) WHERE copy_no = 1
), valid AS (
    SELECT * FROM deliveries WHERE json_valid(payload) AND json_type(payload) = 'OBJECT'
), grp AS (
    SELECT sub_id, file_name, user_ref, create_at,
           unnest(json_extract(payload, '$.data[*]')) AS g,
           generate_subscripts(json_extract(payload, '$.data[*]'), 1) AS gpos
    FROM valid
), taken AS (
    SELECT * FROM grp
    WHERE json_type(g) = 'ARRAY' AND json_extract_string(g, '$[0].identifier.scheme') = 'OpenMarket'
), rec AS (
    SELECT sub_id, file_name, user_ref, create_at, gpos,
           unnest(json_extract(g, '$[*]')) AS r, generate_subscripts(json_extract(g, '$[*]'), 1) AS rpos
    FROM taken
), ord AS (
    SELECT *, unnest(json_extract(r, '$.orders[*]')) AS o,
           generate_subscripts(json_extract(r, '$.orders[*]'), 1) AS opos
    FROM rec
), det AS (
    SELECT *, unnest(json_extract(o, '$.details[*]')) AS d,
           generate_subscripts(json_extract(o, '$.details[*]'), 1) AS dpos
    FROM ord
)
SELECT split_part(file_name, '/', 1) AS proposal, sub_id,
       (row_number() OVER (PARTITION BY sub_id ORDER BY gpos, rpos, opos, dpos) - 1)::BIGINT AS pos,
       user_ref AS id, create_at,
       json_extract_string(r, '$.name') AS name_market,
       json_extract_string(o, '$.date') AS date,
       CAST(json_extract_string(o, '$.amount') AS DOUBLE) AS o_amount,
       json_extract_string(o, '$.orderNumber') AS order_number,
       CAST(json_extract_string(o, '$.shippingCost') AS DOUBLE) AS o_shipping,
       CAST(json_extract_string(o, '$.paymentAmount') AS DOUBLE) AS o_payment,
       CAST(json_extract_string(o, '$.savedAmount') AS DOUBLE) AS o_saved,
       CAST(json_extract_string(d, '$.amount') AS DOUBLE) AS item_amount,
       json_extract_string(d, '$.isCancelled') AS is_cancelled,
       CAST(json_extract_string(d, '$.count') AS DOUBLE) AS qty,
       json_extract_string(d, '$.name') AS name,
       CAST(json_extract_string(d, '$.unitAmount') AS DOUBLE) AS price,
       json_extract_string(d, '$.status') AS status,
       json_extract_string(d, '$.option') AS option,
       json_extract_string(d, '$.categories[0].category') AS category1,
       json_extract_string(d, '$.categories[1].category') AS category2,
       json_extract_string(d, '$.categories[2].category') AS category3,
       json_extract_string(d, '$.categories[3].category') AS category4
FROM det
