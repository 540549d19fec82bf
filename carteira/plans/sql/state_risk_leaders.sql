-- The three riskiest policyholders of each state.
WITH c AS (
    SELECT p.customer_id, count(*) AS claim_count
    FROM claims c JOIN policies p ON c.policy_id = p.policy_id
    GROUP BY p.customer_id
), h AS (
    SELECT h.state, h.customer_id, h.risk_score, coalesce(c.claim_count, 0) AS claim_count,
           row_number() OVER (PARTITION BY h.state
                              ORDER BY h.risk_score DESC NULLS LAST, coalesce(c.claim_count, 0) DESC, h.customer_id)
               AS position
    FROM policyholders h LEFT JOIN c ON h.customer_id = c.customer_id
)
SELECT state, position, customer_id, risk_score, claim_count
FROM h
WHERE position <= 3
