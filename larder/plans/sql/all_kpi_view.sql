SELECT * FROM all_kpi
