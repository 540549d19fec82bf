"""CSV export and source-system CSV loading keep types, NULLs, repeats and text."""

import datetime as dt
import os
import tempfile

import pytest

from carteira import jobs, schemas
from carteira.plans import runs
from carteira.sources import csv as csv_io
from carteira.sources.tables import read_portfolio


def test_export_round_trip_keeps_every_row(spark, odd_dir):
    portfolio = read_portfolio(spark, odd_dir)
    out = tempfile.mkdtemp(prefix="carteira-csv-")
    counts = {r.table_name: r.row_count for r in runs.portfolio_csv_export(portfolio, out).collect()}
    for name, df in portfolio.tables().items():
        assert counts[name] == df.count()
        back = csv_io.read_csv(spark, os.path.join(out, name), schemas.SCHEMAS[name])
        assert back.schema == schemas.SCHEMAS[name]
        assert back.exceptAll(df).count() == 0 and df.exceptAll(back).count() == 0
    # a second export replaces the first
    runs.portfolio_csv_export(portfolio, out)
    again = csv_io.read_csv(spark, os.path.join(out, "claims"), schemas.CLAIMS)
    assert again.count() == portfolio.claims.count()


def test_export_job_counts_rows(spark, sf0001):
    counts = {r.table_name: r.row_count for r in jobs.portfolio_csv_export(spark, sf0001).collect()}
    portfolio = read_portfolio(spark, sf0001)
    assert counts == {name: df.count() for name, df in portfolio.tables().items()}


def test_source_headers_map_to_engine_columns(tmp_path, spark):
    # Made-up source export for the test: Portuguese headers, an extra column, a NULL.
    folder = tmp_path / "export"
    folder.mkdir()
    (folder / "clientes.csv").write_text(
        "cliente_id,nome,estado,segmento,data_cadastro,score_risco,extra\n"
        "1,José Ávila,SP,PF,2020-01-02,7,x\n2,\"Silva, Ltda.\",,PJ,2021-03-04,,y\n",
        encoding="utf-8",
    )
    (folder / "apolices.csv").write_text(
        "apolice_id,cliente_id,ramo,premio_anual,importancia_segurada,data_inicio,status,data_fim\n"
        "10,1,Saúde,1200.5,100000.0,2020-02-29,Ativa,2021-02-28\n",
        encoding="utf-8",
    )
    (folder / "sinistros.csv").write_text(
        "sinistro_id,apolice_id,causa,valor_reclamado,data_ocorrencia,status,dias_resolucao,valor_pago\n"
        "5,10,Colisão,1000.0,2021-01-01,Pago,3,900.0\n5,10,Colisão,1000.0,2021-01-01,Pago,3,900.0\n",
        encoding="utf-8",
    )
    (folder / "pagamentos.csv").write_text(
        "pagamento_id,apolice_id,valor,data_vencimento,status\n7,10,100.0,2021-01-01,Inadimplente\n",
        encoding="utf-8",
    )
    tables = csv_io.read_source_portfolio(spark, str(folder))
    holders = {r.customer_id: r for r in tables["policyholders"].collect()}
    assert holders[1].name == "José Ávila" and holders[1].risk_score == 7
    assert holders[2].name == "Silva, Ltda." and holders[2].state is None and holders[2].risk_score is None
    assert tables["policies"].first().line == "Saúde"
    assert tables["claims"].columns == list(schemas.FEED_CLAIM_COLUMNS)
    assert tables["claims"].count() == 2
    assert spark.sql("select count(*) c from premium_payments").first().c == 1


def odd_text_portfolio(spark):
    """Made-up tables for the test, with text that CSV has to protect."""
    names = ["Ana\nMaria", "Rio\r\nSul", "a\rb", 'Diz "oi", sai', " borda ", "", None, '"', "\u0065\u0301", "#x", "a\\"]
    day = dt.date(2020, 2, 29)
    at = dt.datetime(2021, 1, 2, 3, 4, 5, 678901)
    rows = {
        "policyholders": [(i, name, "SP", "PF", day, None) for i, name in enumerate(names)],
        "policies": [(1, 1, "Auto", 1200.0, 12345678.9, day, "Ativa", None), (2, 1, None, 0.1, 45265.24, day, "Ativa", day)],
        "claims": [(1, 1, "Colisão", 1e-5, day, "Pago\n", 3, 1e15, at)] * 2,
        "premium_payments": [(1, 1, None, day, "Pago", at)],
    }
    return {name: spark.createDataFrame(r, schemas.SCHEMAS[name]) for name, r in rows.items()}


def test_round_trip_keeps_line_breaks_quotes_and_blanks(spark, tmp_path):
    for name, df in odd_text_portfolio(spark).items():
        csv_io.write_csv(df, str(tmp_path / name))
        back = csv_io.read_csv(spark, str(tmp_path / name), schemas.SCHEMAS[name])
        assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))


def test_source_files_hold_plain_records_under_their_header(spark, tmp_path):
    tables = odd_text_portfolio(spark)
    for _ in range(2):
        records = csv_io.write_source_portfolio(tables, str(tmp_path)).collect()
    by_file = {name: sorted(r.record for r in records if r.file == name) for name in ("clientes", "apolices", "sinistros", "pagamentos")}
    assert by_file["apolices"] == ["1,1,Auto,1200.0,12345678.9,2020-02-29,Ativa,", "2,1,,0.1,45265.24,2020-02-29,Ativa,2020-02-29"]
    assert by_file["sinistros"] == ['1,1,Colisão,0.00001,2020-02-29,"Pago\n",3,1000000000000000.0'] * 2
    assert by_file["pagamentos"] == ["1,1,,2020-02-29,Pago"]
    assert '3,"Diz ""oi"", sai",SP,PF,2020-02-29,' in by_file["clientes"]
    assert "4, borda ,SP,PF,2020-02-29," in by_file["clientes"] and "5,,SP,PF,2020-02-29," in by_file["clientes"]
    assert "9,#x,SP,PF,2020-02-29," in by_file["clientes"] and "10,a\\,SP,PF,2020-02-29," in by_file["clientes"]
    for table, name in schemas.SOURCE_FILE_NAMES.items():
        written = []
        for part in (tmp_path / name).glob("*.csv"):
            text = part.read_bytes().decode()
            header = ",".join(schemas.SOURCE_HEADERS[table]) + "\n"
            assert text.startswith(header)
            written += [text[len(header):]]
        assert sorted("".join(written)) == sorted("".join(r + "\n" for r in by_file[name]))
    loaded = csv_io.read_source_portfolio(spark, str(tmp_path))
    assert {r.customer_id: r.name for r in loaded["policyholders"].collect()} == {
        r.customer_id: r.name or None for r in tables["policyholders"].collect()
    }
    assert [r.claimed_amount for r in loaded["claims"].collect()] == [1e-5, 1e-5]


def test_missing_source_column_or_file_is_an_error(spark, tmp_path):
    csv_io.write_source_portfolio(odd_text_portfolio(spark), str(tmp_path))
    (tmp_path / "short").mkdir()
    (tmp_path / "short" / "clientes_old.csv").write_text(",".join(schemas.SOURCE_HEADERS["policyholders"]) + "\n")
    with pytest.raises(Exception, match="clientes"):
        csv_io.read_source_portfolio(spark, str(tmp_path / "short"))
    (tmp_path / "short" / "clientes.csv").write_text("cliente_id,nome\n1,Ana\n")
    with pytest.raises(ValueError, match="estado"):
        csv_io.read_source_portfolio(spark, str(tmp_path / "short"))


def test_types_are_found_from_every_record(spark, tmp_path):
    # Made-up files for the test: one misfit in the last record widens a column.
    header = "a,b,c,d,e,f,g\n"
    rows = ["1,1,2020-02-29,,9223372036854775807,1,x"] * 3 + [",,,,,,", "-2,1.5,2021-02-28,,9223372036854775808,2021-02-30,"]
    for name in schemas.SOURCE_FILE_NAMES.values():
        (tmp_path / f"{name}.csv").write_text(header + "\n".join(rows) + "\n")
    found = [tuple(r)[1:] for r in csv_io.read_inferred_portfolio(spark, str(tmp_path)).collect() if r.file == "clientes"]
    kinds = ["bigint", "double", "date", "string", "double", "string", "string"]
    nulls = [1, 1, 1, 5, 1, 1, 2]
    assert found == [(i + 1, "abcdefg"[i], kinds[i], 5, nulls[i]) for i in range(7)]
    assert spark.sql("select sum(a) s, max(c) c from clientes").first() == (1, dt.date(2021, 2, 28))


def test_types_of_exported_tables_are_found_despite_empty_fields(spark, odd_dir, tmp_path):
    portfolio = read_portfolio(spark, odd_dir)
    csv_io.write_source_portfolio(portfolio.tables(), str(tmp_path))
    found = {(r.file, r.column_name): r.column_type for r in csv_io.read_inferred_portfolio(spark, str(tmp_path)).collect()}
    for table, name in schemas.SOURCE_FILE_NAMES.items():
        for header, field in zip(schemas.SOURCE_HEADERS[table], schemas.SCHEMAS[table].fields):
            assert found[name, header] == field.dataType.simpleString(), header


def test_files_of_one_folder_may_order_their_columns_differently(spark, tmp_path):
    # Made-up payments for the test.
    folder = tmp_path / "mês 1" / "pagamentos"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("pagamento_id,apolice_id,valor,data_vencimento,status\n1,10,5.5,2021-01-01,Pago\n")
    (folder / "b.csv").write_text('status,extra,valor,data_vencimento,apolice_id,pagamento_id\n"Pa\ngo",x,,2021-01-02,20,2\n')
    (folder / "c.csv").write_text("")
    loaded = csv_io.read_source_csv(spark, str(folder), "premium_payments")
    day = dt.date(2021, 1, 1)
    assert sorted(map(tuple, loaded.collect())) == [(1, 10, 5.5, day, "Pago"), (2, 20, None, dt.date(2021, 1, 2), "Pa\ngo")]
    with pytest.raises(ValueError, match="valor"):
        (folder / "d.csv").write_text("pagamento_id,apolice_id,data_vencimento,status\n1,10,2021-01-01,Pago\n")
        csv_io.read_source_csv(spark, str(folder), "premium_payments")


def test_large_files_are_read_by_many_tasks(spark, tmp_path):
    lines = "".join(f"{i},\"Silva, {i}\",SP,PF,2020-01-02,{i % 10}\n" for i in range(100_000))
    (tmp_path / "clientes.csv").write_text("cliente_id,nome,estado,segmento,data_cadastro,score_risco\n" + lines)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    try:
        loaded = csv_io.read_source_csv(spark, str(tmp_path / "clientes.csv"), "policyholders")
        assert loaded.rdd.getNumPartitions() > 10
        assert loaded.selectExpr("count(*)", "count(distinct customer_id)", "sum(customer_id)").first() == (100_000, 100_000, 4_999_950_000)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)


def test_statements_with_chained_parts_run_over_the_loaded_tables(spark, odd_dir, tmp_path):
    csv_io.write_source_portfolio(read_portfolio(spark, odd_dir).tables(), str(tmp_path))
    csv_io.read_source_portfolio(spark, str(tmp_path))
    ratio = spark.sql("""
        WITH premium AS (
            SELECT line, count(*) AS policy_count, sum(annual_premium) AS premium FROM policies WHERE status = 'Ativa' GROUP BY line
        ), paid AS (
            SELECT line, sum(paid_amount) AS paid FROM claims JOIN policies USING (policy_id) WHERE claims.status = 'Pago' GROUP BY line
        ), ratio AS (
            SELECT premium.line, policy_count, round(100 * coalesce(paid, 0) / premium, 1) AS pct FROM premium LEFT JOIN paid ON premium.line = paid.line
        )
        SELECT * FROM ratio
    """)
    expected = {(r.line, r.policy_count, round(r.loss_ratio_pct, 1)) for r in jobs.loss_ratio_by_line(spark, odd_dir).collect()}
    got = {(r.line, r.policy_count): r.pct for r in ratio.collect()}
    assert all(abs(got[line, n] - pct) < 0.11 for line, n, pct in expected) and len(got) == len(expected)
