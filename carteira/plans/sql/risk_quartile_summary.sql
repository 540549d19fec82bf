-- Size, score range, claims and defaults of each risk quartile.
WITH c AS (
    SELECT p.customer_id, count(*) AS claim_count, sum(c.paid_amount::DECIMAL(18, 2)) AS paid
    FROM claims c JOIN policies p ON c.policy_id = p.policy_id
    GROUP BY p.customer_id
), d AS (
    SELECT p.customer_id, count(*) FILTER (WHERE m.status = 'Inadimplente') AS defaulted
    FROM premium_payments m JOIN policies p ON m.policy_id = p.policy_id
    GROUP BY p.customer_id
), q AS (
    SELECT h.customer_id, h.risk_score,
           coalesce(c.claim_count, 0) AS claim_count, coalesce(c.paid, 0) AS paid,
           coalesce(d.defaulted, 0) AS defaulted,
           ntile(4) OVER (ORDER BY h.risk_score DESC NULLS LAST, h.customer_id) AS risk_quartile
    FROM policyholders h
    LEFT JOIN c ON h.customer_id = c.customer_id
    LEFT JOIN d ON h.customer_id = d.customer_id
)
SELECT risk_quartile, count(*) AS customers, min(risk_score) AS min_score, max(risk_score) AS max_score,
       sum(claim_count)::BIGINT AS claim_count,
       round(sum(paid), 2)::DOUBLE AS total_paid,
       sum(defaulted)::BIGINT AS defaulted_payments
FROM q
GROUP BY risk_quartile
ORDER BY risk_quartile
