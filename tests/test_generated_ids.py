"""Tables with generated ids: every other column against a DuckDB statement,
and the ids unique, non-null and the same on every run and partitioning."""

import pytest

from lakeport.plans import lake, tables
from lakeport.sources.raw import read_source
from tests.conftest import assert_same_rows, sf_dir


def _ids_are_keys(df, key_cols, id_col, spark, build):
    rows = df.collect()
    ids = [r[id_col] for r in rows]
    assert None not in ids and len(set(ids)) == len(ids)
    again = {tuple(r[c] for c in key_cols): r[id_col] for r in build().repartition(7).collect()}
    assert {tuple(r[c] for c in key_cols): r[id_col] for r in rows} == again


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_demographics_table(spark, duck, sf):
    folder = sf_dir(sf)
    df = lake.demographics_table(spark, folder)
    assert_same_rows(df.drop("id"), duck(folder), lake.DEMOGRAPHIC_ROWS_SQL)
    cols = [c for c in df.columns if c != "id"]
    _ids_are_keys(df, cols, "id", spark, lambda: lake.demographics_table(spark, folder))


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_city_table(spark, duck, sf):
    folder = sf_dir(sf)
    df = lake.city_table(spark, folder)
    assert_same_rows(df.drop("city_id"), duck(folder), tables.CITY_TABLE_NO_ID_SQL)
    _ids_are_keys(df, ["city_name", "state_code"], "city_id", spark, lambda: lake.city_table(spark, folder))


def test_duplicate_guard(spark):
    from lakeport.operators.quality import CheckFailed
    from lakeport.plans.profiling import duplicate_guard
    from lakeport.session import new_work_dir
    clean = spark.createDataFrame([(1, "a"), (2, "a")], "k int, v string")
    r = duplicate_guard(spark, clean, "t").collect()[0]
    assert r.passed and r.n_violations == 0 and r.n_rows == 2
    dup = spark.createDataFrame([(1, "a"), (1, "a"), (1, "a")], "k int, v string")
    out = new_work_dir(spark, "guard") + "/report"
    with pytest.raises(CheckFailed):
        duplicate_guard(spark, dup, "t", out)
    written = spark.read.parquet(out).collect()[0]
    assert written.n_violations == 2 and not written.passed


def test_raw_read_uses_declared_schema(spark):
    df = read_source(spark, sf_dir("sf0.001"), "arrivals")
    from lakeport import schemas
    assert df.schema == schemas.ARRIVALS
