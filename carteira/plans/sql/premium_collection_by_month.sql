-- Premium collection per due month: billed, paid, late and defaulted instalments and amounts.
WITH m AS (
    SELECT date_trunc('month', due_date)::DATE AS month,
           count(*) AS billed_count,
           count(*) FILTER (WHERE status = 'Pago') AS paid_count,
           count(*) FILTER (WHERE status = 'Atrasado') AS late_count,
           count(*) FILTER (WHERE status = 'Inadimplente') AS defaulted_count,
           sum(amount::DECIMAL(18, 2)) AS billed,
           coalesce(sum(amount::DECIMAL(18, 2)) FILTER (WHERE status = 'Pago'), 0) AS paid,
           coalesce(sum(amount::DECIMAL(18, 2)) FILTER (WHERE status = 'Atrasado'), 0) AS late,
           coalesce(sum(amount::DECIMAL(18, 2)) FILTER (WHERE status = 'Inadimplente'), 0) AS defaulted
    FROM premium_payments
    GROUP BY 1
)
SELECT month, billed_count, paid_count, late_count, defaulted_count,
       round(billed, 2)::DOUBLE AS billed_amount,
       round(paid, 2)::DOUBLE AS paid_amount,
       round(late, 2)::DOUBLE AS late_amount,
       round(defaulted, 2)::DOUBLE AS defaulted_amount,
       round((paid::DOUBLE / nullif(billed::DOUBLE, 0) * 100)::DECIMAL(38, 10), 2)::DOUBLE AS collection_rate_pct
FROM m
ORDER BY month NULLS LAST
