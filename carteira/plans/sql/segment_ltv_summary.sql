-- Per segment: qualifying customers, total, mean and largest lifetime value.
WITH r AS (
    SELECT customer_id, sum(annual_premium::DECIMAL(18, 2)) AS revenue
    FROM policies WHERE status IN ('Ativa', 'Vencida')
    GROUP BY customer_id
)
SELECT h.segment, count(*) AS customers,
       round(sum(r.revenue), 2)::DOUBLE AS total_ltv,
       round((sum(r.revenue)::DOUBLE / count(r.revenue))::DECIMAL(38, 10), 2)::DOUBLE AS mean_ltv,
       round(max(r.revenue), 2)::DOUBLE AS max_ltv
FROM policyholders h JOIN r ON h.customer_id = r.customer_id
GROUP BY h.segment
