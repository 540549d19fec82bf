"""The salted join equals the plain join, and plans stay JVM-side with pushed filters."""

import random
import re

import pytest

from carteira import jobs
from carteira.operators import skew


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_equals_plain_join(spark, how):
    rnd = random.Random(11)
    # one hot key holds a third of the facts; some keys are unknown; some are NULL
    facts = [(i, 1 if i % 3 == 0 else rnd.choice([2, 3, 4, 5, 99, None])) for i in range(3000)]
    fact_df = spark.createDataFrame(facts, "fact_id bigint, key bigint")
    dim_df = spark.createDataFrame([(k, f"d{k}") for k in (1, 2, 3, 4, 5)], "key bigint, label string")
    mine = skew.salted_join(fact_df, dim_df, "key", how=how, sample_fraction=0.1, min_share=0.05)
    plain = fact_df.join(dim_df, "key", how)
    cols = plain.columns
    assert mine.select(*cols).exceptAll(plain).count() == 0
    assert plain.exceptAll(mine.select(*cols)).count() == 0
    hot = {r.key for r in skew.hot_keys(fact_df, "key", 0.1, 0.05).collect()}
    assert 1 in hot and len(hot) <= 20


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["loss_ratio_by_line", "customer_risk_ranking_all", "lapse_risk", "customer_ltv", "monthly_claims_trend",
     "claims_outside_policy_term", "orphan_payments", "default_rate_by_state"],
)
def test_no_python_in_plans(spark, sf001, name):
    plan = _plan(getattr(jobs, name)(spark, sf001))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    df = jobs.premiums_by_line(spark, sf001)
    df.collect()
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,Ativa)]" in plan
    assert "ReadSchema: struct<policy_id:bigint,line:string,annual_premium:double,status:string>" in plan


@pytest.mark.parametrize("name", ["customer_risk_ranking", "customer_risk_report", "customer_ltv", "customer_ltv_report"])
def test_short_rankings_shuffle_counts_not_holders(spark, sf001, name):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "100000")
    try:
        df = getattr(jobs, name)(spark, sf001)
        df.collect()
        moved = [int(n) for n in re.findall(r"ShuffleQueryStage.*?rowCount=(\d+)", df._jdf.queryExecution().toString())]
        assert "SortMergeJoin" not in _plan(df).split("Initial Plan")[0]
        assert all(n < 1000 for n in moved)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
