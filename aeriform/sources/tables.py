"""Parquet layers: written from the executors, read back with a fixed schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
    *,
    rebalance: bool = True,
) -> None:
    """Store ``df`` as Parquet at ``path``, replacing earlier output.

    Every task writes its own files in parallel and the job commits them
    together.  Spark removes the old table before it writes, so a write that
    fails leaves none; run the job again.  With
    ``partition_by`` the table is laid out as ``col=value/`` folders that
    later reads prune.  Rows are then first rebalanced on those columns
    (adaptive execution splits a large value over several tasks and merges
    small ones), so each folder gets a few well-sized files.  Pass
    ``rebalance=False`` when rows already arrive clustered by the partition
    columns, as readings scanned from day folders do: each task then writes
    one or two folders and no shuffle is needed.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by and rebalance else df
    # Whatever the session says, an overwrite leaves no partition of the old table.
    writer = writer_df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read a Parquet layer; with ``schema``, in exactly that column order and typing.

    For a partitioned layer the partition columns take the types given in
    ``schema`` instead of inferred ones (so text such as ``007`` stays
    text) and are moved back to their place in the column order.
    """
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())
