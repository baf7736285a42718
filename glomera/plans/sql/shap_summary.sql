-- uses: patient_shap, test_labels
SELECT feature, coalesce(label, feature) AS label, mean_abs_phi, n_measured,
    row_number() OVER (ORDER BY round(mean_abs_phi, 9) DESC, feature)::INT AS importance_rank
FROM (
    SELECT feature, avg(abs(phi)) AS mean_abs_phi, count(feature_value) AS n_measured
    FROM patient_shap
    GROUP BY feature
)
LEFT JOIN test_labels USING (feature)
