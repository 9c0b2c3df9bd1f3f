SELECT * EXCLUDE (rule_pos) FROM classified_lines
