-- uses: flag_relevant_codes
SELECT patient, sum(is_ckd)::BIGINT AS is_ckd, sum(is_diabetes_2)::BIGINT AS is_diabetes_2,
    max(relevant) AS relevant
FROM flag_relevant_codes
GROUP BY patient
