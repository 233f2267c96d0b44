"""N-gram Jaccard join with a token-group matrix.

Texts become sets of word shingles. The join finds every class of texts connected
by pairs whose sets have a Jaccard similarity of at least ``percent`` / 100:

1. Equal sets collapse into their smallest key.
2. Sets that agree in one of ``BANDS`` MinHash bands fall into one cluster. A pair at
   85 % similarity agrees in none of them once in 700,000 cases.
3. Within a cluster, sets of similar size and content form groups of ``GROUP``. The
   token-group matrix holds each group's token union. A set's overlap with a union
   bounds its overlap with every member, so only groups whose bound reaches the
   threshold are opened and compared exactly. A set is not compared again with a
   group that it is already connected to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.links import bucket_edges, connected_components, dealt_groups
from stellate.llm.tables import stored, table
from stellate.llm.text import distinct, mix, shingles, slices, words

#: MinHash bands and the values in each.
BANDS, ROWS = 28, 6
#: Sets in one group of the token-group matrix.
GROUP = 32
#: Tokens that one block of a cluster holds; a task reads two blocks at most.
BLOCK_TOKENS = 1_000_000
#: Rows of about 50 bytes that may be sent to every executor.
SENT = 1 << 20

_MULTIPLIERS = mix(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def token_sets(column: pa.Array, n: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of texts: first row, offsets of the rows' sets, and the sorted distinct shingle hashes."""
    for part in slices(column):
        doc, hashes = distinct(*shingles(words(part), n))
        yield part.first, np.searchsorted(doc, np.arange(len(part.ends) + 1)), hashes


def band_keys(offsets: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """MinHash band keys (rows: sets that aren't empty)."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    keys = np.zeros((len(starts), BANDS), np.uint64)
    for i, multiplier in enumerate(_MULTIPLIERS if len(starts) else ()):
        least = np.minimum.reduceat((hashes ^ (hashes >> np.uint64(29))) * multiplier, starts)
        keys[:, i // ROWS] = mix(keys[:, i // ROWS] * np.uint64(31) + least + np.uint64(i // ROWS))
    return keys


def set_profiles(documents: DataFrame, n: int) -> DataFrame:
    """Size, fingerprint and band keys of each document's shingle set; columns ``id`` and ``text`` come in."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, hashes in token_sets(batch["text"], n):
                count = np.diff(offsets)
                filled = count > 0
                prints = np.zeros((2, len(count)), np.uint64)
                if filled.any():
                    prints[0, filled] = np.add.reduceat(mix(hashes), offsets[:-1][filled])
                    prints[1, filled] = np.bitwise_xor.reduceat(hashes * np.uint64(0x9FB21C651E98DF25), offsets[:-1][filled])
                ends = np.r_[0, np.cumsum(filled * BANDS)].astype(np.int32)
                keys = pa.ListArray.from_arrays(ends, band_keys(offsets, hashes).reshape(-1).view(np.int64))
                yield pa.record_batch(
                    [batch["id"].slice(first, len(count)), count.astype(np.int64), *prints.view(np.int64), keys],
                    ["id", "n_shingles", "print1", "print2", "bands"],
                )

    return documents.mapInArrow(profile, "id long, n_shingles long, print1 long, print2 long, bands array<long>")


def similar(overlap: np.ndarray, one: np.ndarray, other: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of these sizes and overlap reach the threshold."""
    return 100 * overlap >= percent * (one + other - overlap)


def connect(sets: list[np.ndarray], side: np.ndarray, percent: int, copies: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Label and number of links of each set; sets connected by links between side 0 and side 1 share a label.

    Side 2 is on both. The groups of the token-group matrix are cut from side 1; sets of
    side 0 are the queries. A link counts as often as its other set has ``copies``.
    Without them links aren't counted, and groups already connected to a query are skipped.
    """
    size = np.array([len(s) for s in sets])
    label, links = np.arange(len(sets)), np.zeros(len(sets), np.int64)
    if len(sets) < 2:
        return label, links
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    offsets = np.r_[0, np.cumsum(size)]
    queries, order = np.flatnonzero(side != 1), np.flatnonzero(side != 0)
    order = order[np.lexsort([[int(sets[i][0]) for i in order], size[order]])]
    query_tokens = np.concatenate([tokens[offsets[i] : offsets[i + 1]] for i in queries]) if len(queries) else tokens[:0]
    query_starts = np.r_[0, np.cumsum(size[queries])][:-1]
    seen = np.zeros(int(tokens.max()) + 1, np.int32)
    for at in range(0, len(order) if len(queries) else 0, GROUP):
        group = order[at : at + GROUP]
        inside = np.concatenate([tokens[offsets[i] : offsets[i + 1]] for i in group])
        starts = np.r_[0, np.cumsum(size[group])][:-1]
        np.add.at(seen, inside, 1)
        counts = seen[query_tokens]
        alone = np.repeat(np.isin(queries, group), size[queries])
        bound = np.add.reduceat((counts > alone).astype(np.int64), query_starts)
        seen[inside] = 0
        for q in queries[similar(np.minimum(bound, size[queries]), size[queries], size[group].min(), percent)]:
            other = label[group] != label[q]
            if copies is None and not other.any():
                continue
            own = tokens[offsets[q] : offsets[q + 1]]
            seen[own] = 1
            overlap = np.add.reduceat(seen[inside], starts)
            seen[own] = 0
            linked = similar(overlap, size[q], size[group], percent)
            for found in np.unique(label[group[other & linked]]):
                label[label == found] = label[q]
            if copies is not None:
                partners = group[linked & (group != q)]
                links[q] += copies[partners].sum()
                if side[q] == 0:
                    links[partners] += copies[q]
    return label, links


def jaccard_classes(
    documents: DataFrame, n: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text", count_links: bool = False
) -> DataFrame:
    """Connected classes of texts whose shingle sets are similar.

    Words are separated by ASCII white space and compared with A-Z in lower case. A
    text of fewer than n words has its whole sequence as its one shingle. Returns
    ``key``, ``n_shingles`` and ``component_id``, the smallest key of the class. Null
    texts and texts without words have an empty set and a class of their own. Keys are
    meant to be unique; rows that repeat one share its class, whatever their texts.
    With ``count_links``, ``n_links`` is the number of other rows that a row links with;
    every two sets of a cluster are then compared, even if they are connected already.
    """
    documents = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    profiles = stored(set_profiles(documents, n), "set-profiles")
    same = F.struct("n_shingles", "print1", "print2").alias("same")
    filled = profiles.where("n_shingles > 0").select("id", "n_shingles", same, "bands")
    classes = filled.groupBy("same").agg(F.min("id").alias("first"), F.first("bands").alias("bands"), F.count("*").alias("copies"))
    buckets = stored(classes.select(F.explode("bands").alias("bucket"), F.col("first").alias("id")), "set-buckets")
    clusters = connected_components(bucket_edges(buckets))
    weighed = clusters.join(profiles.select("id", F.col("n_shingles").alias("weight")), "id")
    copies = classes.select(F.col("first").alias("id"), "copies") if count_links else None
    weighed = weighed.join(copies, "id") if count_links else weighed.withColumn("copies", F.lit(1).cast("long"))
    dealt = stored(dealt_groups(stored(weighed, "set-clusters"), BLOCK_TOKENS, "copies"), "set-blocks")
    # Most texts are like no other. While the rest is few, sending their ids around spares a shuffle of all texts.
    dealt = F.broadcast(dealt) if dealt.count() <= SENT else dealt

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, offsets, hashes in token_sets(batch["text"], n):
                sets = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64) * 8), pa.py_buffer(hashes)]
                )
                rest = batch.drop_columns(["text"]).slice(first, len(offsets) - 1)
                yield pa.record_batch([*rest.columns, sets.cast(pa.binary())], [*rest.schema.names, "tokens"])

    def to_links(rows: pd.DataFrame) -> pd.DataFrame:
        links = []
        for (_, left, right), part in rows.groupby(["component", "left", "right"], sort=False):
            ids = part["id"].to_numpy()
            side = np.full(len(part), 2) if left == right else (part["block"] == right).to_numpy().astype(int)
            copies = part["copies"].to_numpy() if count_links else None
            label, count = connect([np.frombuffer(t, np.uint64) for t in part["tokens"]], side, percent, copies)
            links.append(np.stack([ids, ids[label], count], axis=1)[(label != np.arange(len(label))) | (count > 0)])
        return pd.DataFrame(np.concatenate(links), columns=["a", "b", "links"])

    texts = documents.join(dealt, "id").select("text", "id", "component", "block", "left", "right", "task", "copies")
    sets = texts.mapInArrow(to_sets, "id long, component long, block int, left int, right int, task long, copies long, tokens binary")
    edges = sets.groupBy("task").applyInPandas(to_links, "a long, b long, links long")
    edges = stored(edges, "set-links") if count_links else edges
    linked = connected_components(edges)
    firsts = classes.select("same", "first", "copies").join(linked, F.col("first") == F.col("id"), "left")
    columns = ["n_shingles", "component_id"]
    if count_links:
        counts = edges.groupBy(F.col("a").alias("first")).agg(F.sum("links").alias("links"))
        firsts = firsts.join(counts, "first", "left").withColumn("n_links", F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
        columns.append("n_links")
    firsts = firsts.withColumn("component_id", F.coalesce("component", "first")).select("same", *columns[1:])
    found = filled.join(firsts, "same").select(F.col("id").alias(key), *columns)
    empty = profiles.where("n_shingles = 0").select("id", "n_shingles", F.col("id").alias("component_id"), F.lit(0).cast("long").alias("n_links"))
    return found.union(empty.select("id", *columns))


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Documents connected by a similarity of 85 % in their sets of four-word shingles."""
    return jaccard_classes(table(spark, folder, "documents").select("doc_id", "text"), n=4, percent=85, count_links=True)
