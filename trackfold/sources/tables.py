"""Table readers.

Every input is read with its declared schema (``schemas.SCHEMAS``).  The scan
stays lazy, so Catalyst prunes unused columns and nested fields and pushes
filters into the Parquet reader.
"""

from __future__ import annotations

import os

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from trackfold.sources.schemas import SCHEMAS, SchemaMismatch, check_schema


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` inside ``folder``: ``name.parquet`` (file or directory)."""
    return os.path.join(folder, f"{name}.parquet")


_VALIDATED: set[tuple[str, str, str, int]] = set()


def _modification_time(spark: SparkSession, path: str) -> int:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p).getModificationTime()


def common_schema(spark: SparkSession, path: str) -> StructType:
    """The schema of all Parquet files under ``path``, whose footers Spark's tasks read and merge.

    Raises if one file stores a field with another type than the rest.
    """
    try:
        return spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise SchemaMismatch(f"the files of {path} disagree about a field's type: {error}") from error


def read_declared(spark: SparkSession, path: str, name: str, validate: bool = True) -> DataFrame:
    """Read Parquet at ``path`` with the declared schema of table ``name``.

    With ``validate`` the schema of all files (footer metadata only) is compared
    with the declaration first, so a missing or retyped field fails loudly
    instead of silently reading as NULL.  A field that only some files hold is
    NULL in the others.  A path already validated by this application is not
    validated again until it is modified.
    """
    declared = SCHEMAS[name]
    if validate:
        key = (spark.sparkContext.applicationId, path, name, _modification_time(spark, path))
        if key not in _VALIDATED:
            check_schema(declared, common_schema(spark, path), path)
            _VALIDATED.add(key)
    return spark.read.schema(declared).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str, validate: bool = True) -> DataFrame:
    """Read table ``name`` from ``folder`` with its declared schema."""
    return read_declared(spark, table_path(folder, name), name, validate)


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path``, on any file system that Spark reaches, is a folder."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """The data files under ``path`` with their size and modification time; no file is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("path", "length", "modificationTime")


def read_files(spark: SparkSession, table: str, paths: list[str], name: str) -> DataFrame:
    """Some Parquet files of the table at ``table``, read with the declared schema of table ``name``."""
    read_declared(spark, table, name)
    return spark.read.schema(SCHEMAS[name]).parquet(*paths) if paths else spark.createDataFrame([], SCHEMAS[name])


class Tables:
    """Lazy accessor for the tables of one folder, validating each schema once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._checked: set[str] = set()

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        validate = name not in self._checked
        df = read_table(self.spark, self.folder, name, validate=validate)
        self._checked.add(name)
        return df

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def without(self, name: str, *fields: str) -> DataFrame:
        """A table whose scan leaves some fields of its ``data`` unread, whatever the plan above it looks like."""
        full = self.get(name).schema
        data = StructType([f for f in full["data"].dataType.fields if f.name not in fields])
        narrow = StructType([StructField(f.name, data if f.name == "data" else f.dataType) for f in full.fields])
        return self.spark.read.schema(narrow).parquet(table_path(self.folder, name))


def scan_day_range(events: DataFrame, lo: int, hi: int, day: str = "day") -> DataFrame:
    """Rows whose ``day`` key lies in the inclusive range [lo, hi].

    On a day-partitioned table this prunes partitions; on a flat file it is a
    pushed-down Parquet filter.  A NULL day never qualifies.
    """
    return events.where(F.col(day).between(F.lit(lo), F.lit(hi)))


def day_key_to_date(day: Column) -> Column:
    """Date encoded by a ``yyyyMMdd`` integer key."""
    return F.make_date(
        (day / 10000).cast("int"), ((day / 100).cast("int") % 100), (day % 100)
    )
