-- Resolution time per cause of loss and claim status.
SELECT cause, status,
       count(*) AS claim_count,
       count(resolution_days) AS with_days,
       round(avg(resolution_days)::DECIMAL(38, 10), 2)::DOUBLE AS mean_days,
       min(resolution_days) AS min_days,
       max(resolution_days) AS max_days
FROM claims
GROUP BY cause, status
ORDER BY cause NULLS LAST, status NULLS LAST
