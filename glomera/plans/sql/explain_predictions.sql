-- uses: explanation_steps
SELECT * FROM explanation_steps WHERE prediction < 60
