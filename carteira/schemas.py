"""Declared schemas, label sets and source header names of the portfolio tables.

Every loader reads with these schemas instead of inferring types, so ids and counts are
always 64-bit, money is double and dates are dates, whatever the file format.
"""

from __future__ import annotations

from pyspark.sql import types as T

POLICYHOLDERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("risk_score", T.LongType()),
    ]
)

POLICIES = T.StructType(
    [
        T.StructField("policy_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("line", T.StringType()),
        T.StructField("annual_premium", T.DoubleType()),
        T.StructField("sum_insured", T.DoubleType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("end_date", T.DateType()),
    ]
)

CLAIMS = T.StructType(
    [
        T.StructField("claim_id", T.LongType()),
        T.StructField("policy_id", T.LongType()),
        T.StructField("cause", T.StringType()),
        T.StructField("claimed_amount", T.DoubleType()),
        T.StructField("occurred_on", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("resolution_days", T.LongType()),
        T.StructField("paid_amount", T.DoubleType()),
        T.StructField("reported_at", T.TimestampNTZType()),
    ]
)

PREMIUM_PAYMENTS = T.StructType(
    [
        T.StructField("payment_id", T.LongType()),
        T.StructField("policy_id", T.LongType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("due_date", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("recorded_at", T.TimestampNTZType()),
    ]
)

CLAIM_FEED = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "policyholders": POLICYHOLDERS,
    "policies": POLICIES,
    "claims": CLAIMS,
    "premium_payments": PREMIUM_PAYMENTS,
    "claim_feed": CLAIM_FEED,
}

# The four tables of a portfolio, in the order reports list them.
PORTFOLIO_TABLES = ("policyholders", "policies", "claims", "premium_payments")

# Claims as they come out of the incoming CSV feed: the claims columns without the
# arrival timestamp.
FEED_CLAIM_COLUMNS = (
    "claim_id",
    "policy_id",
    "cause",
    "claimed_amount",
    "occurred_on",
    "status",
    "resolution_days",
    "paid_amount",
)

# Column names of the source system's CSV files (Portuguese), per table, in the same
# order as the columns of the table's schema above. The source system names the files
# clientes, apolices, sinistros and pagamentos.
SOURCE_HEADERS: dict[str, tuple[str, ...]] = {
    "policyholders": (
        "cliente_id",
        "nome",
        "estado",
        "segmento",
        "data_cadastro",
        "score_risco",
    ),
    "policies": (
        "apolice_id",
        "cliente_id",
        "ramo",
        "premio_anual",
        "importancia_segurada",
        "data_inicio",
        "status",
        "data_fim",
    ),
    "claims": (
        "sinistro_id",
        "apolice_id",
        "causa",
        "valor_reclamado",
        "data_ocorrencia",
        "status",
        "dias_resolucao",
        "valor_pago",
    ),
    "premium_payments": (
        "pagamento_id",
        "apolice_id",
        "valor",
        "data_vencimento",
        "status",
    ),
}

SOURCE_FILE_NAMES = {
    "policyholders": "clientes",
    "policies": "apolices",
    "claims": "sinistros",
    "premium_payments": "pagamentos",
}

# Status labels the analyses select on. They are compared exactly: other case, stray
# blanks or a decomposed accent do not match.
POLICY_ACTIVE = "Ativa"
POLICY_CANCELLED = "Cancelada"
POLICY_EXPIRED = "Vencida"
CLAIM_PAID = "Pago"
PAYMENT_PAID = "Pago"
PAYMENT_LATE = "Atrasado"
PAYMENT_DEFAULTED = "Inadimplente"

# Known label sets of the source system, in composed Unicode form, per checked column.
KNOWN_LABELS: dict[tuple[str, str], tuple[str, ...]] = {
    ("policyholders", "state"): ("SP", "RJ", "MG", "RS", "PR", "BA", "PE", "CE"),
    ("policyholders", "segment"): ("PF", "PJ"),
    ("policies", "line"): ("Auto", "Vida", "Residencial", "Saúde", "Empresarial"),
    ("policies", "status"): ("Ativa", "Cancelada", "Vencida"),
    ("claims", "cause"): (
        "Colisão",
        "Furto/Roubo",
        "Incêndio",
        "Danos naturais",
        "Invalidez",
        "Falecimento",
        "Danos elétricos",
    ),
    ("claims", "status"): ("Pago", "Em análise", "Negado", "Em recurso"),
    ("premium_payments", "status"): ("Pago", "Atrasado", "Inadimplente"),
}

# Lapse-risk bands: days without a billed due date above each bound.
LAPSE_CRITICAL = "Crítico"
LAPSE_HIGH = "Alto"
LAPSE_MODERATE = "Moderado"
