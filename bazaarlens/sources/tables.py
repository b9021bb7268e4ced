"""Readers for the landed tables.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``. Readers
return lazy DataFrames, so Catalyst prunes columns and pushes filters into the
Parquet scan of whatever query uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def offer_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "offer_feed")


def search_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_responses")


def listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listing_pages")


def code_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "code_results")


def legacy_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "legacy_master")


def search_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "search_seeds")
