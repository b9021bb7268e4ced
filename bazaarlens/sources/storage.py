"""The stored master: versioned Parquet directories plus a commit log.

A master location holds ``v00000001-<id>/``, ``v00000002-<id>/``, ... and a
``commits`` dataset. A new state is written to a new version directory; only
after that write has committed is a row appended to the commit log, and
readers always open the newest committed version. A reader therefore never
sees a half-written table, and earlier versions stay in place. Each attempt
writes to its own directory, so a retry after a failure between the write
and the commit record never collides with the abandoned attempt.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bazaarlens.schemas import LEGACY_NAME, MASTER_COLUMNS
from bazaarlens.sources.legacy import drop_index_columns, with_legacy_columns

COMMIT_SCHEMA = T.StructType([T.StructField("version", T.LongType()),
                              T.StructField("path", T.StringType())])


def is_missing_path(err: AnalysisException) -> bool:
    return (getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND"
            or "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err))


def _probe(spark: SparkSession) -> SparkSession:
    """A sibling session (same context and files) for reads that may find
    nothing: an expected missing path then is not reported to the listeners
    of the caller's session, such as those collecting observed metrics."""
    return spark.newSession()


def committed_versions(spark: SparkSession, location: str) -> DataFrame:
    """The commit log of a master location (empty if there is none yet)."""
    try:
        return _probe(spark).read.schema(COMMIT_SCHEMA).json(f"{location}/commits")
    except AnalysisException as err:
        if is_missing_path(err):
            return spark.createDataFrame([], COMMIT_SCHEMA)
        raise


def latest_version(spark: SparkSession, location: str):
    """(version, path) of the newest committed version, or None."""
    row = committed_versions(spark, location).orderBy(F.col("version").desc()).limit(1).collect()
    return (row[0]["version"], row[0]["path"]) if row else None


_LOOK_UP = object()


def write_version(df: DataFrame, location: str, latest=_LOOK_UP) -> str:
    """Write ``df`` as the next version of the master at ``location``; return its path.

    ``latest`` is the (version, path) the caller already looked up (or None
    for an empty location); by default it is looked up here.
    """
    spark = df.sparkSession
    if latest is _LOOK_UP:
        latest = latest_version(spark, location)
    version = 1 if latest is None else latest[0] + 1
    path = f"{location}/v{version:08d}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(path)
    spark.createDataFrame([(version, path)], COMMIT_SCHEMA).coalesce(1).write.mode("append").json(
        f"{location}/commits")
    return path


def read_master(spark: SparkSession, location: str) -> DataFrame | None:
    """The newest committed master at ``location``, or None when there is none."""
    latest = latest_version(spark, location)
    return None if latest is None else spark.read.parquet(latest[1])


def empty_master_text(spark: SparkSession) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType()) for c in MASTER_COLUMNS])
    return spark.createDataFrame([], schema)


def bootstrap_legacy(spark: SparkSession, path: str) -> DataFrame:
    """Load a stored legacy master as text in master column names, or start an
    empty one with the full schema when nothing exists at ``path``.

    Only absence starts empty: any other read failure is raised, so a broken
    master is never silently replaced by an empty table.
    """
    try:
        _probe(spark).read.parquet(path).schema
    except AnalysisException as err:
        if is_missing_path(err):
            return empty_master_text(spark)
        raise
    stored = spark.read.parquet(path)
    legacy = with_legacy_columns(drop_index_columns(stored))
    return legacy.select(*[(F.col(LEGACY_NAME[c]) if c in LEGACY_NAME else F.lit(None))
                           .cast("string").alias(c) for c in MASTER_COLUMNS])


def bootstrap_master(spark: SparkSession, location: str, schema: T.StructType) -> DataFrame:
    """The newest committed master at ``location``, or an empty one of ``schema``."""
    stored = read_master(spark, location)
    return stored if stored is not None else spark.createDataFrame([], schema)


def write_snapshot(df: DataFrame, root: str, label: str) -> DataFrame:
    """Save ``df`` under ``snapshot=label`` below ``root``, replacing only that
    label's copy (dynamic partition overwrite); return the stored copy."""
    labelled = df.withColumn("snapshot", F.lit(label).cast("string"))
    (labelled.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy("snapshot").parquet(root))
    # An explicit schema keeps the label text (partition discovery would read
    # a numeric label as a number).
    return (df.sparkSession.read.schema(labelled.schema).parquet(root)
            .filter(F.col("snapshot") == label))
