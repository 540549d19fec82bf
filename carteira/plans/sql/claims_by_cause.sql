-- Claim counts, claimed and paid totals and paid share per cause of loss.
WITH c AS (
    SELECT cause, count(*) AS claim_count,
           count(*) FILTER (WHERE status = 'Pago') AS paid_count,
           coalesce(sum(claimed_amount::DECIMAL(18, 2)), 0) AS claimed,
           coalesce(sum(paid_amount::DECIMAL(18, 2)), 0) AS paid
    FROM claims
    GROUP BY cause
)
SELECT cause, claim_count, paid_count,
       round(claimed, 2)::DOUBLE AS total_claimed,
       round(paid, 2)::DOUBLE AS total_paid,
       round((paid::DOUBLE / nullif(claimed::DOUBLE, 0) * 100)::DECIMAL(38, 10), 2)::DOUBLE AS paid_share_pct
FROM c
ORDER BY total_paid DESC, cause NULLS LAST
