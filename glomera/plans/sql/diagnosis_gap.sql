-- uses: diagnosis_vs_risk
SELECT was_diagnosed, risk_band, count(*) AS n_patients FROM diagnosis_vs_risk GROUP BY ALL
