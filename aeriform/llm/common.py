"""Small helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aeriform.storage import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared scratch space and read back.

    Cuts lineage, so that later stages neither recompute it nor depend on
    the executors that made it.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Hand at most ``rows`` rows at once to Python, unless the session sets another number.

    Spark's default of 10,000 suits short rows; that many whole texts fill a
    worker's memory several times over.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if spark.conf.get(name) == "10000":
        spark.conf.set(name, rows)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def given(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used and inside whatever loop."""
    return F.transform(F.array(value), use)[0]


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet (names compare without case)."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name = f"_{name}"
    return name


def runs_of(texts: list[str], chars: int) -> Iterator[tuple[int, int]]:
    """Ranges [a, b) of consecutive texts holding about ``chars`` characters, one text at least."""
    start = size = 0
    for i, text in enumerate(texts):
        if size and size + len(text) > chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)
