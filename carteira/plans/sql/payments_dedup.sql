-- One row per distinct premium payment row.
SELECT DISTINCT * FROM premium_payments
