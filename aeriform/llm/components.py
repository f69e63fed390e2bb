"""Connected components of a large set of links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeriform.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id reaches.

    ``links`` has two long columns, ``a`` and ``b``, in any direction; the
    result has ``id`` and ``component`` for every id in it.

    In each round an id takes the smallest label among its neighbours', and
    then that label's own label, which halves the way to go.  Labels are
    aggregated before they are shuffled, so an id with very many links
    costs no task more than others.
    """
    links = links.where(F.col("a") != F.col("b"))
    both = stored(links.union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        held = labels.select(F.col("id").alias("b"), F.col("component").alias("near"))
        nearest = both.join(held, "b").groupBy(F.col("a").alias("id")).agg(F.min("near").alias("near"))
        reached = stored(labels.join(nearest, "id").select("id", "component", F.least("component", "near").alias("near")), "labels")
        # The label's own label may be smaller still.
        onward = reached.select(F.col("id").alias("near"), F.col("near").alias("next"))
        moved = stored(reached.join(onward, "near", "left").select("id", F.least("near", "next").alias("new"), "component"), "labels")
        labels = moved.select("id", F.col("new").alias("component"))
        if moved.where(F.col("new") != F.col("component")).isEmpty():
            return labels
