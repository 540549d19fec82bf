-- Paid claims as a percentage of active annual premium, per line.
WITH premium AS (
    SELECT line, count(DISTINCT policy_id) AS policy_count,
           sum(annual_premium::DECIMAL(18, 2)) AS premium
    FROM policies
    WHERE status = 'Ativa'
    GROUP BY line
), paid AS (
    SELECT p.line, count(*) AS claim_count, sum(c.paid_amount::DECIMAL(18, 2)) AS paid
    FROM claims c
    JOIN policies p ON c.policy_id = p.policy_id
    WHERE c.status = 'Pago'
    GROUP BY p.line
)
SELECT pr.line,
       pr.policy_count,
       round(pr.premium, 2)::DOUBLE AS total_premium,
       coalesce(pd.claim_count, 0) AS claim_count,
       round(coalesce(pd.paid, 0), 2)::DOUBLE AS total_paid,
       round((coalesce(pd.paid, 0)::DOUBLE / nullif(pr.premium::DOUBLE, 0) * 100)::DECIMAL(38, 10), 2)::DOUBLE
           AS loss_ratio_pct
FROM premium pr
LEFT JOIN paid pd ON pr.line = pd.line
ORDER BY loss_ratio_pct DESC NULLS LAST, pr.line NULLS LAST
