SELECT * EXCLUDE (run_date) FROM ${weekly_change_history} WHERE run_date = DATE '2024-06-28'
