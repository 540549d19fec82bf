-- Insured exposure and premium rate per mille of active policies, per line.
WITH l AS (
    SELECT line, count(*) AS policy_count,
           sum(sum_insured::DECIMAL(18, 2)) AS insured,
           sum(annual_premium::DECIMAL(18, 2)) AS premium
    FROM policies
    WHERE status = 'Ativa'
    GROUP BY line
)
SELECT line, policy_count,
       round(insured, 2)::DOUBLE AS total_sum_insured,
       round(premium, 2)::DOUBLE AS total_premium,
       round((premium::DOUBLE / nullif(insured::DOUBLE, 0) * 1000)::DECIMAL(38, 10), 4)::DOUBLE
           AS premium_rate_per_mille
FROM l
ORDER BY line NULLS LAST
