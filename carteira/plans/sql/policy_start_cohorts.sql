-- Policies written, still active, and annual premium per start month and line.
SELECT date_trunc('month', start_date)::DATE AS month, line,
       count(*) AS policies,
       count(*) FILTER (WHERE status = 'Ativa') AS active_policies,
       round(sum(annual_premium::DECIMAL(18, 2)), 2)::DOUBLE AS total_premium
FROM policies
GROUP BY 1, 2
ORDER BY month, line NULLS LAST
