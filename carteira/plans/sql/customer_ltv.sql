-- Top 30 policyholders by lifetime value against their segment.
WITH r AS (
    SELECT customer_id, count(DISTINCT policy_id) AS policy_count,
           sum(annual_premium::DECIMAL(18, 2)) AS revenue
    FROM policies
    WHERE status IN ('Ativa', 'Vencida')
    GROUP BY customer_id
), b AS (
    SELECT h.customer_id, h.segment, h.state, r.policy_count, r.revenue::DOUBLE AS revenue
    FROM policyholders h
    JOIN r ON h.customer_id = r.customer_id
), s AS (
    SELECT segment, sum(revenue::DECIMAL(18, 2))::DOUBLE / count(revenue) AS seg_mean
    FROM b GROUP BY segment
)
SELECT b.customer_id, b.segment, b.state, b.policy_count,
       round(b.revenue::DECIMAL(38, 10), 2)::DOUBLE AS ltv,
       round((b.revenue / b.policy_count)::DECIMAL(38, 10), 2)::DOUBLE AS avg_ticket,
       round(s.seg_mean::DECIMAL(38, 10), 2)::DOUBLE AS segment_avg_ltv,
       round((b.revenue - s.seg_mean)::DECIMAL(38, 10), 2)::DOUBLE AS deviation,
       round((percent_rank() OVER (PARTITION BY b.segment ORDER BY b.revenue ASC NULLS LAST) * 100)::DECIMAL(38, 10), 1)::DOUBLE
           AS segment_percentile
FROM b
LEFT JOIN s ON b.segment IS NOT DISTINCT FROM s.segment
ORDER BY ltv DESC NULLS LAST, customer_id
LIMIT 30
