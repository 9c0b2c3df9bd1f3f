-- Unclassified lines classified by the first matching rule, with that rule.
WITH first_rule AS (
    SELECT x.sub_id, x.pos,
           arg_min(struct_pack(rule_pos := r.rule_pos, c1 := r.category1, c2 := r.category2,
                               c3 := r.category3, c4 := r.category4), r.rule_pos) AS hit
    FROM normalize_market x JOIN keyword_rules r ON contains(x.name, r.keyword)
    WHERE x.category1 = '미분류'
    GROUP BY x.sub_id, x.pos
)
SELECT a.* REPLACE (
        CASE WHEN a.category1 = '미분류' THEN coalesce(f.hit.c1, '미분류') ELSE a.category1 END AS category1,
        CASE WHEN a.category1 = '미분류' THEN CASE WHEN f.hit IS NULL THEN '미분류' ELSE f.hit.c2 END ELSE a.category2 END AS category2,
        CASE WHEN a.category1 = '미분류' THEN CASE WHEN f.hit IS NULL THEN '미분류' ELSE f.hit.c3 END ELSE a.category3 END AS category3,
        CASE WHEN a.category1 = '미분류' THEN CASE WHEN f.hit IS NULL THEN '미분류' ELSE f.hit.c4 END ELSE a.category4 END AS category4),
        f.hit.rule_pos AS rule_pos
    FROM normalize_market a LEFT JOIN first_rule f ON a.sub_id = f.sub_id AND a.pos = f.pos
