SELECT * EXCLUDE (bond_name) FROM ${weekly_change_history}
