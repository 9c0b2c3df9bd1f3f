SELECT r.rule_pos, r.keyword, count(c.rule_pos) AS lines, count(DISTINCT c.name) AS names
FROM keyword_rules r LEFT JOIN classified_lines c ON c.rule_pos = r.rule_pos
GROUP BY r.rule_pos, r.keyword
