import datetime
import math
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

RAW_TABLES = ["arrivals", "airport_codes", "city_demographics", "country_codes", "subdivisions", "label_files",
              "reentries"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def make_spark():
    session = (SparkSession.builder.master("local[8]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="lakeport-test-"))
    return session


def make_duck():
    import duckdb

    def connect(folder):
        con = duckdb.connect()
        for t in RAW_TABLES:
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
        return con
    return connect


@pytest.fixture(scope="session")
def spark():
    yield make_spark()


@pytest.fixture(scope="session")
def duck():
    return make_duck()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, tuple) else str(x)) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def assert_same_rows(df, con, sql):
    got = normalise(df.collect())
    cur = con.execute(sql)
    want = normalise(cur.fetchall())
    names = [d[0] for d in cur.description]
    assert df.columns == names, (df.columns, names)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert a == b, (a, b)
