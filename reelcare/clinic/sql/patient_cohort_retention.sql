WITH visits AS (
    SELECT patient_id, actual_price,
           date_trunc('month', min(completion_date) OVER (PARTITION BY patient_id))::DATE AS cohort_month,
           date_diff('month', cohort_month, completion_date::DATE)::INTEGER AS months_since
    FROM procedures_completed
    WHERE completion_date IS NOT NULL AND patient_id IN (SELECT id FROM patients)
)
SELECT cohort_month, months_since, cohort_size, count(DISTINCT patient_id) AS active_patients,
       coalesce(sum(actual_price), 0)::DECIMAL(28, 2) AS revenue
FROM visits
JOIN (SELECT cohort_month, count(DISTINCT patient_id) AS cohort_size FROM visits GROUP BY ALL) USING (cohort_month)
GROUP BY ALL
