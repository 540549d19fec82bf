-- Severity of paid claims per line of the claimed policy.
WITH l AS (
    SELECT p.line, count(*) AS paid_claims,
           sum(c.claimed_amount::DECIMAL(18, 2)) AS claimed,
           sum(c.paid_amount::DECIMAL(18, 2)) AS paid,
           count(c.paid_amount) AS with_paid
    FROM claims c JOIN policies p ON c.policy_id = p.policy_id
    WHERE c.status = 'Pago'
    GROUP BY p.line
)
SELECT line, paid_claims,
       round(claimed, 2)::DOUBLE AS total_claimed,
       round(paid, 2)::DOUBLE AS total_paid,
       round((paid::DOUBLE / nullif(with_paid, 0))::DECIMAL(38, 10), 2)::DOUBLE AS avg_paid,
       round((paid::DOUBLE / nullif(claimed::DOUBLE, 0) * 100)::DECIMAL(38, 10), 2)::DOUBLE AS payout_pct
FROM l
ORDER BY line NULLS LAST
