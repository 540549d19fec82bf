"""The claims update and the cleaning run on small made-up tables, and their laws on the odd ones."""

import datetime as dt
import unicodedata
from dataclasses import replace

from carteira import jobs, schemas
from carteira.plans import kpis, runs
from carteira.sources.tables import read_portfolio, read_table

DAY, AT = dt.date(2021, 2, 3), dt.datetime(2021, 3, 4)


def test_newest_feed_line_of_a_claim_wins(spark, tmp_path):
    # Made-up claims and feed lines for the test.
    stored = [(1, 10, "Colisão", 5.0, DAY, "Pago", 1, 5.0, AT)] * 2 + [(2, 10, None, None, DAY, "Pago", None, 0.0, AT)]
    lines = [(2, 1, "2,10,Colisão,7.0,2021-02-03,Negado,5,0.0"), (1, 9, "2,10,Colisão,6.0,2021-02-03,Pago,5,6.0"),
             (2, 2, "3,99,Incêndio,8.0,2021-02-03,Pago,5,8.0"), (3, 1, "1,10,Colisão,,2021-02-03,Pago,5,6.0")]
    claims, feed = spark.createDataFrame(stored, schemas.CLAIMS), spark.createDataFrame(lines, schemas.CLAIM_FEED)
    first = runs.claims_feed_apply(spark, claims, feed, str(tmp_path / "a"))
    assert sorted(map(tuple, first.collect())) == [
        stored[0],
        (2, 10, "Colisão", 7.0, DAY, "Negado", 5, 0.0, None),
        (3, 99, "Incêndio", 8.0, DAY, "Pago", 5, 8.0, None),
    ]
    again = runs.claims_feed_apply(spark, first, feed, str(tmp_path / "b"))
    assert sorted(map(repr, again.collect())) == sorted(map(repr, first.collect()))
    assert [r.batch_id for r in spark.read.parquet(str(tmp_path / "a" / "quarantine")).collect()] == [3]


def test_claims_update_of_the_odd_tables_has_one_row_per_claim(spark, odd_dir):
    updated = jobs.claims_feed_apply(spark, odd_dir)
    known = read_table(spark, odd_dir, "claims").select("claim_id").union(jobs.claim_feed_load(spark, odd_dir).select("claim_id"))
    assert updated.count() == updated.select("claim_id").distinct().count() == known.distinct().count()


def test_cleaning_sets_label_variants_and_drops_copies(spark, odd_dir, tmp_path):
    p = read_portfolio(spark, odd_dir)
    counts = {tuple(r)[:3]: r.row_count for r in runs.portfolio_cleaning_run(p, str(tmp_path)).collect()}
    expected = {}
    for table, column in schemas.KNOWN_LABELS:
        rows = set()
        for row in p.tables()[table].collect():
            d = row.asDict()
            for (t, c), names in schemas.KNOWN_LABELS.items():
                if t == table and d[c] is not None:
                    d[c] = {n.lower(): n for n in names}.get(unicodedata.normalize("NFC", d[c].strip().lower()), d[c])
            rows.add(tuple(d.items()))
        for row in rows:
            key = (table, column, dict(row)[column])
            expected[key] = expected.get(key, 0) + 1
    assert counts == expected


def version_feed(spark, *lines):
    """Made-up feed lines for the test: file, line, claim, status."""
    records = [(b, n, f"{claim},10,Colisão,100.0,2021-01-01,{status},3,0.0") for b, n, claim, status in lines]
    return spark.createDataFrame(records, schemas.CLAIM_FEED)


def test_versions_don_t_depend_on_the_order_of_files(spark, tmp_path):
    first = [(1, 1, 7, "Negado"), (1, 2, 8, "Pago"), (1, 3, 7, "Negado")]
    second = [(2, 1, 7, "Pago"), (2, 2, 8, "N/A,")]
    third = [(3, 1, 7, "Negado"), (3, 2, 9, "Pago")]
    expected = [
        (7, 1, "Negado", 1, 1, 2, 1), (7, 2, "Pago", 2, 1, 3, 1), (7, 3, "Negado", 3, 1, None, None),
        (8, 1, "Pago", 1, 2, None, None), (9, 1, "Pago", 3, 2, None, None),
    ]

    def found(versions):
        return sorted(tuple(r) for r in versions.select("claim_id", "version", "status", "from_batch", "from_line", "to_batch", "to_line").collect())

    together = runs.claim_versions_run(spark, version_feed(spark, *first, *second, *third), str(tmp_path / "all"))
    assert found(together) == expected
    earlier = None
    for step, files in enumerate([third, first, second, first]):
        out = str(tmp_path / str(step))
        versions = runs.claim_versions_run(spark, version_feed(spark, *files), out, earlier)
        earlier = out
    assert found(versions) == expected


def test_changes_name_the_columns_that_differ(spark, odd_dir, tmp_path):
    p = read_portfolio(spark, odd_dir)
    day = dt.date(2020, 1, 1)
    before = spark.createDataFrame([(1, "Ana", "SP", "PF", day, 1), (2, "Bia", None, "PF", day, None), (3, "Cid", "SP", "PF", day, 3)], schemas.POLICYHOLDERS)
    after = spark.createDataFrame([(1, "Ana ", "SP", "PF", None, 1), (2, "Bia", None, "PF", day, None), (4, "Davi", "SP", "PF", day, 3)] * 2, schemas.POLICYHOLDERS)
    one, other = replace(p, policyholders=before), replace(p, policyholders=after)
    found = sorted(tuple(r) for r in runs.portfolio_changes(one, other, str(tmp_path / "changes")).collect())
    assert found == [("policyholders", 1, "changed", "name,signup_date"), ("policyholders", 3, "removed", None), ("policyholders", 4, "added", None)]
    back = sorted(tuple(r) for r in runs.portfolio_changes(other, one, str(tmp_path / "back")).collect())
    assert back == [found[0], ("policyholders", 3, "added", None), ("policyholders", 4, "removed", None)]


def test_daily_run_renews_the_analyses_from_cleaned_tables(spark, odd_dir, tmp_path):
    out = str(tmp_path / "daily")
    for _ in range(2):
        found = jobs.portfolio_daily_run(spark, odd_dir, "2024-03-31", out)
    cleaned = read_portfolio(spark, f"{out}/cleaned")
    expected = kpis.lapse_risk(cleaned.policies, cleaned.premium_payments, "2024-03-31")
    lapsed = found.where("analysis = 'lapse_risk'")
    assert {(r["item"], r.figure) for r in lapsed.collect()} == {(str(r.policy_id), float(r.days_since_payment)) for r in expected.collect()}
    assert cleaned.policies.where("status not in ('Ativa', 'Cancelada', 'Vencida')").count() == 0
    assert cleaned.claims.count() == spark.read.parquet(f"{out}/updated/claims").count()
    assert found.count() == found.distinct().count() and found.select("analysis").distinct().count() == 5
