-- uses: patient_shap
SELECT feature, feature_value IS NOT NULL AS is_measured, above, up_to, count(*) AS n_patients, avg(phi) AS mean_phi
FROM (
    SELECT patient, feature, feature_value, phi,
        max(border) FILTER (border < feature_value) AS above, min(border) FILTER (border >= feature_value) AS up_to
    FROM patient_shap JOIN tree_levels USING (feature)
    GROUP BY ALL
)
GROUP BY ALL
