SELECT model, key, arg_min(value, pos) AS value FROM report_variables GROUP BY model, key
