WITH cells AS (
    SELECT unnest(['patient', 'report_date', 'main_dg_code', 'other_dg_code']) AS column_name,
        unnest([patient::VARCHAR, report_date::VARCHAR, main_dg_code, other_dg_code]) AS cell
    FROM dg_from_report
)
SELECT column_name, count(*) AS n_rows, count(cell) AS n_filled, count(DISTINCT [cell]) AS n_distinct
FROM cells
GROUP BY column_name
