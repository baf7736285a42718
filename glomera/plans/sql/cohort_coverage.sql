SELECT (SELECT count(DISTINCT [patient]) FROM dg_from_report) AS n_report_patients,
    count(DISTINCT [patient]) AS n_lab_patients,
    count(DISTINCT [patient]) FILTER (nclp = 17339) AS n_egfr_patients,
    n_egfr_patients / nullif(n_lab_patients, 0) AS egfr_share
FROM labs_all
