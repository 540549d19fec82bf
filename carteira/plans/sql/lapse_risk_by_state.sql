-- Lapse-risk policies and premium at risk per holder state and risk band.
WITH r AS (
    SELECT policy_id, max(due_date) AS last_due_date FROM premium_payments GROUP BY policy_id
), a AS (
    SELECT p.customer_id, p.annual_premium, date_diff('day', r.last_due_date, current_date) AS days
    FROM policies p JOIN r ON p.policy_id = r.policy_id
    WHERE p.status = 'Ativa'
)
SELECT h.state,
       CASE WHEN a.days > 180 THEN 'Crítico' WHEN a.days > 90 THEN 'Alto' ELSE 'Moderado' END AS lapse_risk,
       count(*) AS policy_count,
       round(sum(a.annual_premium::DECIMAL(18, 2)), 2)::DOUBLE AS premium_at_risk
FROM a LEFT JOIN policyholders h ON a.customer_id = h.customer_id
WHERE a.days > 60
GROUP BY 1, 2
ORDER BY state NULLS LAST, lapse_risk
