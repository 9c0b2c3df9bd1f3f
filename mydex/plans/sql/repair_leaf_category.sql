-- Unknown leaf categories filled from their parent.
WITH filled AS (
    SELECT * REPLACE (coalesce(category1, '미분류') AS category1, coalesce(category2, '미분류') AS category2,
                      coalesce(category3, '미분류') AS category3, coalesce(category4, '미분류') AS category4)
    FROM keep_latest_snapshot
)
SELECT * EXCLUDE (other_leaf) REPLACE (
        CASE WHEN category3 <> '미분류' AND category4 = '미분류'
             THEN CASE WHEN other_leaf THEN category3 || '(미분류)' ELSE category3 END
             ELSE category4 END AS category4)
    FROM (SELECT *, bool_or(category4 <> '미분류') OVER (PARTITION BY proposal, category1, category2, category3) AS other_leaf
          FROM filled)
