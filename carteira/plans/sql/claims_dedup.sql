-- One row per distinct claims row.
SELECT DISTINCT * FROM claims
