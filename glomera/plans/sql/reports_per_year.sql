SELECT year(report_date)::INT AS dg_year, count(*) AS n_lines FROM dg_from_report GROUP BY ALL
