-- Every policyholder with zero-filled claim and default figures and a default rate.
WITH c AS (
    SELECT p.customer_id, count(*) AS claim_count, sum(c.paid_amount::DECIMAL(18, 2)) AS paid
    FROM claims c JOIN policies p ON c.policy_id = p.policy_id
    GROUP BY p.customer_id
), d AS (
    SELECT p.customer_id,
           count(*) FILTER (WHERE m.status = 'Inadimplente') AS defaulted,
           count(*) AS total
    FROM premium_payments m JOIN policies p ON m.policy_id = p.policy_id
    GROUP BY p.customer_id
)
SELECT h.customer_id, h.name, h.state, h.segment, h.risk_score,
       coalesce(c.claim_count, 0) AS claim_count,
       coalesce(c.paid, 0)::DOUBLE AS total_paid,
       coalesce(d.defaulted, 0) AS defaulted_payments,
       coalesce(d.total, 0) AS total_payments,
       round((coalesce(d.defaulted, 0)::DOUBLE / nullif(coalesce(d.total, 0), 0) * 100)::DECIMAL(38, 10), 2)::DOUBLE
           AS default_rate_pct
FROM policyholders h
LEFT JOIN c ON h.customer_id = c.customer_id
LEFT JOIN d ON h.customer_id = d.customer_id
