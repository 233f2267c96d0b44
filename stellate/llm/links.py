"""Groups of linked rows: connected components, and groups dealt to tasks in blocks of bounded size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stellate.llm.tables import stored


def both_ways(edges: DataFrame) -> DataFrame:
    """Each edge from either end."""
    return edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest id reachable from each id that has an edge: columns ``id`` and ``component``.

    ``edges`` has columns ``a`` and ``b``. Rounds of large-star and small-star steps
    (each node's neighbours move to its smallest neighbour) turn every component
    into a star around its smallest id; the number of rounds grows with the
    logarithm of the longest path. Smallest neighbours are combined before the
    shuffle, so a node with very many edges is no hot key there, and every round is
    written to the shared folder. Edges of a node to itself don't count.
    """
    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        ways = both_ways(edges)
        least = ways.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = stored(large.where("a <> b").distinct(), "large-star")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = stored(small.where("a <> b").distinct(), "small-star")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )


def bucket_edges(buckets: DataFrame) -> DataFrame:
    """Edges from every member of a shared bucket to its smallest member.

    ``buckets`` has columns ``bucket`` and ``id``. That links a bucket of n rows by
    n - 1 edges instead of all its pairs.
    """
    shared = buckets.groupBy("bucket").agg(F.min("id").alias("b"), F.max("id").alias("last")).where("b < last")
    return buckets.join(shared.select("bucket", "b"), "bucket").select(F.col("id").alias("a"), "b").where("a <> b").distinct()


def dealt_groups(members: DataFrame, limit: int, *kept: str) -> DataFrame:
    """Deal the members of groups to tasks so that each pair of a group meets in exactly one block pair.

    ``members`` has columns ``id``, ``component`` and ``weight``. Groups up to
    ``limit`` in weight stay whole and share tasks. Larger groups are cut into blocks
    by a hash of the id, and each two blocks meet in a task of their own, so no task
    grows with a group. Returns ``id``, ``component``, ``block``, ``left``, ``right``
    and ``task``: within a task, rows of block ``left`` are to be compared with rows
    of block ``right``. Columns named in ``kept`` come with them. A large group's rows are
    repeated for each of its blocks, which Spark's size estimate doesn't see; the hint
    keeps a join from collecting them in the driver for a broadcast.
    """
    total = members.agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0]
    bins = max(1, -(-int(total) // limit))
    blocks = members.groupBy("component").agg(F.ceil(F.sum("weight") / F.lit(limit)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id", F.lit(7)), F.col("blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = members.join(blocks, "component").withColumn("block", own).withColumn("other", other)
    rows = rows.withColumn("left", F.least("block", "other")).withColumn("right", F.greatest("block", "other"))
    task = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(bins))).otherwise(
        F.xxhash64("component", "left", "right")
    )
    return rows.select("id", "component", "block", "left", "right", task.alias("task"), *kept).hint("merge")
