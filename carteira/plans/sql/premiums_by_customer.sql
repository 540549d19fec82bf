-- Distinct policies, revenue and first and last start per customer, active or expired policies.
SELECT customer_id,
       count(DISTINCT policy_id) AS policy_count,
       sum(annual_premium::DECIMAL(18, 2))::DOUBLE AS revenue,
       min(start_date) AS first_start,
       max(start_date) AS last_start
FROM policies
WHERE status IN ('Ativa', 'Vencida')
GROUP BY customer_id
