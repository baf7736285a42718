-- uses: target_events, recorded_sex, panel_values, leaking_tests
-- For each training row and test, the latest value in the patient's history and its time.
SELECT t.patient, g_entry, target, nclp, arg_max(lab_value, entry) AS lab_value, max(entry) AS observed_at
FROM (SELECT * FROM target_events SEMI JOIN recorded_sex USING (patient)) t
JOIN (SELECT * FROM panel_values ANTI JOIN leaking_tests USING (nclp)) v
    ON v.patient = t.patient AND entry <= g_entry
GROUP BY ALL
