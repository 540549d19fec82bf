from carteira.plans import portfolio


def test_claims_per_hundred_active_policies(spark):
    policies = spark.createDataFrame(
        [(1, "Auto", "Ativa"), (2, "Auto", "Ativa"), (3, "Auto", "Ativa"), (4, "Auto", "Vencida"), (5, "Vida", "Ativa"),
         (6, "Saúde", "Cancelada"), (7, None, "Ativa"), (8, "Vida", "ATIVA")],
        "policy_id long, line string, status string",
    )
    claims = spark.createDataFrame(
        [(1, "Pago"), (1, "Negado"), (4, "Pago"), (4, "Pago "), (6, "Pago"), (7, "Pago"), (99, "Pago")], "policy_id long, status string"
    )
    rows = [tuple(r) for r in portfolio.claim_frequency_by_line(claims, policies).collect()]
    assert rows == [("Auto", 3, 4, 2, 133.33, 66.67), ("Vida", 1, 0, 0, 0.0, 0.0), (None, 1, 0, 0, 0.0, 0.0)]
