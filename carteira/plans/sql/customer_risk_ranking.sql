-- Top 20 policyholders of the risk ranking.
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
), base AS (
    SELECT h.customer_id, h.name, h.state, h.segment, h.risk_score,
           coalesce(c.claim_count, 0) AS claim_count,
           coalesce(c.paid, 0) AS paid,
           round((coalesce(d.defaulted, 0)::DOUBLE / nullif(coalesce(d.total, 0), 0) * 100)::DECIMAL(38, 10), 2)::DOUBLE
               AS default_rate_pct
    FROM policyholders h
    LEFT JOIN c ON h.customer_id = c.customer_id
    LEFT JOIN d ON h.customer_id = d.customer_id
)
SELECT customer_id, name, state, segment, risk_score, claim_count,
       round(paid, 2)::DOUBLE AS total_paid,
       default_rate_pct,
       rank() OVER (ORDER BY risk_score DESC NULLS LAST, claim_count DESC) AS risk_rank,
       rank() OVER (PARTITION BY state ORDER BY risk_score DESC NULLS LAST) AS state_risk_rank,
       ntile(4) OVER (ORDER BY risk_score DESC NULLS LAST, customer_id) AS risk_quartile
FROM base
ORDER BY risk_rank, customer_id
LIMIT 20
