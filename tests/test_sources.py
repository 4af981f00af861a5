"""Delimited sources, named views and small operators (made-up rows)."""

from pyspark.sql import functions as F

from lakeport.functions import is_missing
from lakeport.operators import transform
from lakeport.session import new_work_dir
from lakeport.sources import read_csv, register_views, sinks


def test_csv_keeps_text_and_na(spark):
    path = new_work_dir(spark, "csv")
    with open(path.replace("file:", "") + "/countries.csv", "w", encoding="utf-8") as fh:
        fh.write('Name,Code\nNamibia,NA\n"Korea, Republic of",KR\nCôte d\'Ivoire,CI\nEmpty,\n')
    rows = [tuple(r) for r in read_csv(spark, path + "/countries.csv").collect()]
    assert rows == [("Namibia", "NA"), ("Korea, Republic of", "KR"), ("Côte d'Ivoire", "CI"), ("Empty", None)]


def test_semicolon_csv_with_spaced_headers(spark):
    path = new_work_dir(spark, "csv")
    with open(path.replace("file:", "") + "/demo.csv", "w", encoding="utf-8") as fh:
        fh.write("City;Median Age;Foreign-born\nElm;41.5;\nOak;30;12\n")
    df = read_csv(spark, path + "/demo.csv", sep=";")
    assert df.columns == ["City", "Median Age", "Foreign-born"]
    got = transform.conform(df, {"city_name": "City", "median_age": ("Median Age", "double"),
                                 "foreign_born": ("Foreign-born", "int")}).collect()
    assert [tuple(r) for r in got] == [("Elm", 41.5, None), ("Oak", 30.0, 12)]


def test_views_and_small_operators(spark):
    df = spark.createDataFrame([(1, "US", 1.0), (2, "us", float("nan")), (3, None, None)], "id int, c string, x double")
    register_views({"t": df})
    assert spark.sql("SELECT count(*) FROM t WHERE c = 'US'").collect()[0][0] == 1
    assert [r.id for r in transform.keep_equal(df, "c", "US").collect()] == [1]
    assert [r.id for r in transform.null_rows(df, "c").collect()] == [3]
    assert [r.m for r in transform.derive(df, m=is_missing("x")).orderBy("id").collect()] == [False, True, True]
    assert [r.id for r in transform.sort_by(df, "c").collect()] == [3, 1, 2]
    exploded = transform.expand(spark.createDataFrame([(1, [1, 2]), (2, []), (3, None)], "k int, a array<int>"), "a")
    assert sorted(tuple(r) for r in exploded.collect()) == [(1, 1), (1, 2)]


def test_keyed_sample_is_independent_of_partitioning(spark):
    df = spark.range(0, 4000).withColumn("k", F.col("id").cast("string"))
    a = {r.id for r in transform.sample(df, 0.1, key=["k"]).collect()}
    b = {r.id for r in transform.sample(df.repartition(13), 0.1, key=["k"]).collect()}
    assert a == b and 250 < len(a) < 550


def test_command_line_runs_a_job(spark):
    import os
    from lakeport.__main__ import JOBS, main
    from tests.conftest import sf_dir
    assert "weekly_arrivals" in JOBS and main(["list"]) == 0
    out = new_work_dir(spark, "cli") + "/weekly"
    assert main(["run", "weekly_arrivals", "--source", sf_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(out).count() > 0
    assert os.path.isdir(out.replace("file:", ""))


def test_command_line_builds_the_lake_once(spark):
    import pytest
    from lakeport.__main__ import main
    from tests.conftest import sf_dir
    out = new_work_dir(spark, "cli-lake")
    assert main(["build-lake", "--source", sf_dir("sf0.001"), "--output", out]) == 0
    assert spark.read.parquet(f"{out}/date_table.parquet").count() == 2224
    with pytest.raises(FileExistsError):
        main(["build-lake", "--source", sf_dir("sf0.001"), "--output", out])


def test_a_folder_with_many_rows_is_written_by_several_tasks(spark, monkeypatch):
    """No task sorts all rows of a frequent value, however much they shrink in a shuffle."""
    monkeypatch.setattr(sinks, "SORTED_BYTES", "4k")
    path = f"{new_work_dir(spark, 'states')}/t"
    rows = spark.range(0, 20_000, 1, 8).selectExpr("id", "'NY' AS state")
    before = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    sinks.write_table(rows, path, partition_by=["state"])
    assert len(spark.read.parquet(path).inputFiles()) > 1
    assert spark.read.parquet(path).agg({"id": "sum"}).first()[0] == sum(range(20_000))
    assert spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == before
