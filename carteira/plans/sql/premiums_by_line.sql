-- Distinct active policies and unrounded premium sum per line.
SELECT line,
       count(DISTINCT policy_id) AS policy_count,
       sum(annual_premium::DECIMAL(18, 2))::DOUBLE AS total_premium
FROM policies
WHERE status = 'Ativa'
GROUP BY line
