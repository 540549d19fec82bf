"""Generated portfolios: schemas, ranges, keys, label weights, and the same rows at any
partitioning."""

from pyspark.sql import functions as F

from carteira import schemas
from carteira.plans import generate


def test_generated_tables_have_the_declared_schemas(spark):
    tables = generate.generate_portfolio(spark, 300, 500, 250, 1200, seed=1)
    for name, df in tables.items():
        assert [(f.name, f.dataType) for f in df.schema.fields] == [
            (f.name, f.dataType) for f in schemas.SCHEMAS[name].fields
        ]


def test_ranges_keys_and_rules(spark):
    t = generate.generate_portfolio(spark, 2000, 4000, 3000, 8000, seed=5)
    p = t["policies"].agg(F.min("annual_premium"), F.max("annual_premium"), F.min("customer_id"),
                          F.max("customer_id"), F.min("start_date"), F.max("start_date")).first()
    assert 500 <= p[0] and p[1] <= 15000 and p[2] >= 1 and p[3] <= 2000
    assert str(p[4]) >= "2019-01-01" and str(p[5]) <= "2023-06-30"
    assert t["policies"].where("end_date != add_months(start_date, 12)").count() == 0
    c = t["claims"]
    assert c.where("status != 'Pago' and paid_amount != 0").count() == 0
    assert c.where("status = 'Pago' and (paid_amount < 0.6 * claimed_amount - 0.01 or paid_amount > claimed_amount)").count() == 0
    assert c.where("resolution_days < 1 or resolution_days > 365").count() == 0
    share = t["premium_payments"].where("status = 'Pago'").count() / 8000
    assert 0.70 < share < 0.80
    states = {r.state for r in t["policyholders"].select("state").distinct().collect()}
    assert states == set(schemas.KNOWN_LABELS[("policyholders", "state")])


def test_rows_do_not_depend_on_partitioning(spark):
    one = generate.generate_policies(spark, 1000, 100, seed=9, partitions=1)
    many = generate.generate_policies(spark, 1000, 100, seed=9, partitions=7)
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_hot_keys_take_their_share(spark):
    t = generate.generate_portfolio(spark, 1000, 5000, 3000, 20000, seed=2, hot_customer_share=0.02, hot_policy_share=0.1)
    fleet = t["premium_payments"].where("policy_id = 1").count() / 20000
    company = t["policies"].where("customer_id = 1").count() / 5000
    assert 0.08 < fleet < 0.12 and 0.01 < company < 0.03
