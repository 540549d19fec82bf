-- The ten active policies longest without a billed due date.
WITH r AS (
    SELECT policy_id, max(due_date) AS last_due_date,
           count(*) FILTER (WHERE status = 'Inadimplente') AS defaulted_payments
    FROM premium_payments
    GROUP BY policy_id
), a AS (
    SELECT p.policy_id, p.customer_id, p.line, p.annual_premium, r.defaulted_payments,
           date_diff('day', r.last_due_date, current_date) AS days_since_payment
    FROM policies p
    JOIN r ON p.policy_id = r.policy_id
    WHERE p.status = 'Ativa'
)
SELECT policy_id, customer_id, line,
       round(annual_premium::DECIMAL(38, 10), 2)::DOUBLE AS annual_premium,
       days_since_payment::INTEGER AS days_since_payment, defaulted_payments,
       CASE WHEN days_since_payment > 180 THEN 'Crítico'
            WHEN days_since_payment > 90 THEN 'Alto'
            ELSE 'Moderado' END AS lapse_risk
FROM a
WHERE days_since_payment > 60
ORDER BY days_since_payment DESC, policy_id
LIMIT 10
