"""Small frame helpers that several corpus operators share."""
from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dropwise.session import work_root


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """The named columns of a Parquet table of the input folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet").select(*columns)


def stored(df: DataFrame) -> DataFrame:
    """Write a frame as Parquet below the session's shared checkpoint folder and read it back.

    What follows starts from the files, so a lost executor never repeats the work before them.
    The files stay until the folder's owner clears it, as results may be read at any later time."""
    path = f"{work_root(df.sparkSession)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, order: list[str], name: str, buckets: int) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in column ``name``.

    A group may hold any share of all rows: its rows are dealt into hashed buckets that are
    numbered apart, and each bucket then starts where the ones before it end. Repeated rows get
    different numbers. ``df`` is read twice, so pass a stored frame."""
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)).cast("int"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(group, "_bucket").agg(F.count("*").alias("_rows"))
              .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order)) - 1
    return (dealt.withColumn("_place", within).join(starts, [group, "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_place")).drop("_bucket", "_place", "_start"))


def buckets_for(rows: int, per_bucket: int = 20_000) -> int:
    """Buckets that keep a group of so many rows at a bounded size each."""
    return 1 + rows // per_bucket


def utf8_bytes(text: str) -> Column:
    """Length of a text column in UTF-8 bytes; null has none."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def filtered(documents: DataFrame, *needed: str, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The documents that ``keep`` returns, with their own columns only.

    ``keep`` gets the ``needed`` columns under their names and may add any others: the rest of
    the columns are hidden from it under names of their own."""
    names = {c: c if c in needed else f"_own_{k}" for k, c in enumerate(documents.columns)}
    return keep(documents.toDF(*names.values())).select(*(F.col(new).alias(old) for old, new in names.items()))
