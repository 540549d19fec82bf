-- Claim frequency and paid total per policyholder risk score.
WITH c AS (
    SELECT p.customer_id, count(*) AS claim_count, sum(c.paid_amount::DECIMAL(18, 2)) AS paid
    FROM claims c JOIN policies p ON c.policy_id = p.policy_id
    GROUP BY p.customer_id
)
SELECT h.risk_score, count(*) AS customers,
       sum(coalesce(c.claim_count, 0))::BIGINT AS claim_count,
       round((sum(coalesce(c.claim_count, 0))::DOUBLE / count(*))::DECIMAL(38, 10), 4)::DOUBLE AS claims_per_customer,
       round(coalesce(sum(c.paid), 0), 2)::DOUBLE AS total_paid
FROM policyholders h LEFT JOIN c ON h.customer_id = c.customer_id
GROUP BY h.risk_score
ORDER BY h.risk_score DESC NULLS LAST
