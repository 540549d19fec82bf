import os
from urllib.parse import urlparse

from carteira.session import materialize, new_work_dir, remove_intermediates


def folder(df):
    return os.path.dirname(urlparse(df.inputFiles()[0]).path)


def test_only_intermediate_tables_are_removed(spark):
    remove_intermediates(spark)
    kept = new_work_dir(spark, "result")
    tables = [materialize(spark.range(5)), materialize(spark.range(6))]
    tables[1].write.parquet(kept)
    folders = [folder(t) for t in tables]
    assert all(map(os.path.isdir, folders))
    assert remove_intermediates(spark) == 2
    assert not any(map(os.path.exists, folders))
    assert spark.read.parquet(kept).count() == 6
    assert remove_intermediates(spark) == 0
