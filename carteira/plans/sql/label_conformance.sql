-- Label values outside the known label sets, per table and column.
SELECT 'policyholders' AS table_name, 'state' AS column_name, state AS value, count(*) AS row_count
FROM policyholders WHERE state IS NULL OR state NOT IN ('SP', 'RJ', 'MG', 'RS', 'PR', 'BA', 'PE', 'CE') GROUP BY 3
UNION ALL
SELECT 'policyholders', 'segment', segment, count(*)
FROM policyholders WHERE segment IS NULL OR segment NOT IN ('PF', 'PJ') GROUP BY 3
UNION ALL
SELECT 'policies', 'line', line, count(*)
FROM policies WHERE line IS NULL OR line NOT IN ('Auto', 'Vida', 'Residencial', 'Saúde', 'Empresarial') GROUP BY 3
UNION ALL
SELECT 'policies', 'status', status, count(*)
FROM policies WHERE status IS NULL OR status NOT IN ('Ativa', 'Cancelada', 'Vencida') GROUP BY 3
UNION ALL
SELECT 'claims', 'cause', cause, count(*)
FROM claims WHERE cause IS NULL OR cause NOT IN ('Colisão', 'Furto/Roubo', 'Incêndio', 'Danos naturais', 'Invalidez', 'Falecimento', 'Danos elétricos') GROUP BY 3
UNION ALL
SELECT 'claims', 'status', status, count(*)
FROM claims WHERE status IS NULL OR status NOT IN ('Pago', 'Em análise', 'Negado', 'Em recurso') GROUP BY 3
UNION ALL
SELECT 'premium_payments', 'status', status, count(*)
FROM premium_payments WHERE status IS NULL OR status NOT IN ('Pago', 'Atrasado', 'Inadimplente') GROUP BY 3
