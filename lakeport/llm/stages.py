"""Intermediate tables in the cluster's shared folder, and files that tasks write there."""

import os
import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from lakeport.session import shared_dir


def new_folder(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that no other run uses. Writers create it."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Later steps then start from files that survive the loss of an executor,
    and the work behind ``df`` runs once.
    """
    path = new_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def file_system(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system behind ``uri`` and the path in it, for use inside tasks."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    if "://" not in uri:
        return fs.LocalFileSystem(), os.path.abspath(uri)
    return fs.FileSystem.from_uri(uri)
