SELECT report_date, count(*) AS n_lines FROM dg_from_report GROUP BY ALL
