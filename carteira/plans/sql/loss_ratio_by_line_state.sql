-- Loss ratio per line and holder state.
WITH located AS (
    SELECT p.*, h.state
    FROM policies p LEFT JOIN policyholders h ON p.customer_id = h.customer_id
), premium AS (
    SELECT line, state, count(DISTINCT policy_id) AS policy_count,
           sum(annual_premium::DECIMAL(18, 2)) AS premium
    FROM located WHERE status = 'Ativa'
    GROUP BY line, state
), paid AS (
    SELECT l.line, l.state, count(*) AS claim_count, sum(c.paid_amount::DECIMAL(18, 2)) AS paid
    FROM claims c JOIN located l ON c.policy_id = l.policy_id
    WHERE c.status = 'Pago'
    GROUP BY l.line, l.state
)
SELECT pr.line, pr.state, pr.policy_count,
       round(pr.premium, 2)::DOUBLE AS total_premium,
       coalesce(pd.claim_count, 0) AS claim_count,
       round(coalesce(pd.paid, 0), 2)::DOUBLE AS total_paid,
       round((coalesce(pd.paid, 0)::DOUBLE / nullif(pr.premium::DOUBLE, 0) * 100)::DECIMAL(38, 10), 2)::DOUBLE
           AS loss_ratio_pct
FROM premium pr
LEFT JOIN paid pd ON pr.line = pd.line AND pr.state = pd.state
ORDER BY loss_ratio_pct DESC NULLS LAST, pr.line NULLS LAST, pr.state NULLS LAST
