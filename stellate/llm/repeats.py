"""Removal of repeated passages, found with suffix arrays over shards of text.

Every string of ``length`` bytes that also starts earlier is removed, wherever in the
corpus the earlier one stands. Equal strings have to meet in one shard for that:

1. Within each string the smallest hash of its ``SEED``-byte substrings picks an
   anchor. Consecutive strings with the same anchor form one fragment. Equal strings
   have equal anchors, so strings whose anchor occurs once in the corpus are unique.
2. Fragments of the other anchors with equal content are one class, of which the
   first occurrence stands for all; later ones are repeats as a whole.
3. A string reaches at least half of its remaining bytes beyond its anchor on one side.
   So classes can only share a string if they agree in that much before or behind a
   common anchor. Those that do are dealt to shards by anchor. A shard's suffix array,
   sorted by induction, and its permuted common prefixes give each group of equal
   strings; all but the first of a group are repeats.
4. A passage with other text around it in very many documents gives one anchor more
   such classes than a shard holds. Their strings are grouped by anchor and hash
   instead, so that they spread over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stellate.llm.suffixes import common_prefixes, suffix_array
from stellate.llm.tables import stored, table
from stellate.llm.text import prefix_hashes, slices, span_hashes

SEED = 24
#: Fragments in a shard, about; a fragment has fewer than 2 * length bytes.
SHARD = 4_000


def fragments(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Document, first and last string start, and hashes of each fragment.

    The hashes are those of the anchor, of the content, and of the anchor with half of a
    string's other bytes before and behind it (0 where the fragment ends sooner).
    """
    nothing = np.empty(0, np.int64)
    if len(data) < length:
        return nothing, nothing, nothing, *[nothing.astype(np.uint64)] * 4
    sums = prefix_hashes(data)
    place = np.arange(len(data) - SEED + 1)
    hashes = span_hashes(sums, place, place + SEED)
    bits = np.uint64(len(data).bit_length())
    least, width = (hashes >> bits << bits) | place.astype(np.uint64), 1
    want = length - SEED + 1
    while 2 * width <= want:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    if width < want:
        least = np.minimum(least[: len(least) - (want - width)], least[want - width :])
    anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(anchor))
    doc = np.searchsorted(ends, start, "right")
    inside = start + length <= ends[np.minimum(doc, len(ends) - 1)]
    start, anchor, doc = start[inside], anchor[inside], doc[inside]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])][: len(start)])
    last = np.r_[first[1:], len(start)][: len(first)] - 1
    first, last, doc, anchor = start[first], start[last], doc[first], anchor[first]
    half, behind = (length - SEED + 1) // 2, anchor + SEED
    before = np.where(anchor - half >= first, span_hashes(sums, np.maximum(anchor - half, 0), behind), 0)
    after = np.where(behind + half <= last + length, span_hashes(sums, anchor, np.minimum(behind + half, len(data))), 0)
    return doc, first - starts[doc], last - starts[doc], hashes[anchor], span_hashes(sums, first, last + length), before, after


def repeated_starts(contents: list[bytes], order: np.ndarray, length: int) -> list[list[tuple[int, int]]]:
    """For each fragment, stretches of string starts that an earlier string equals.

    ``order`` numbers the fragments by their place in the corpus.
    """
    size = np.array([len(c) for c in contents])
    ends = np.cumsum(size + 1)
    text = np.frombuffer(b"\0".join(contents) + b"\0", np.uint8).astype(np.int64) + 1
    text[ends - 1] = 0
    sorted_ = suffix_array(text)
    shared = common_prefixes(text, sorted_, np.repeat(ends - 1, size + 1))
    part = np.repeat(np.arange(len(size)), size + 1)
    offset = np.arange(len(text)) - (ends - size - 1)[part]
    group = np.cumsum(shared[sorted_] < length)
    whole = offset[sorted_] + length <= size[part[sorted_]]
    group, at = group[whole], sorted_[whole]
    by_place = np.lexsort((offset[at], order[part[at]], group))
    group, at = group[by_place], at[by_place]
    later = np.sort(at[1:][group[1:] == group[:-1]])
    found: list[list[tuple[int, int]]] = [[] for _ in contents]
    if len(later):
        cut = np.flatnonzero((later[1:] != later[:-1] + 1) | (part[later[1:]] != part[later[:-1]])) + 1
        for a, b in zip(later[np.r_[0, cut]].tolist(), later[np.r_[cut, len(later)] - 1].tolist(), strict=True):
            found[part[a]].append((int(offset[a]), int(offset[b])))
    return found


def repeated_strings(documents: DataFrame, fragments_: DataFrame, length: int) -> DataFrame:
    """Strings (``id``, ``first``, ``last``) of these fragments (``id``, ``span``, ``anchor``) that an earlier one equals."""

    def to_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, text, spans in zip(*(batch[c].to_pylist() for c in ("id", "text", "spans")), strict=True):
                span, anchor = (np.array([s[c] for s in spans], np.int64) for c in ("span", "anchor"))
                count = span % length + 1
                ends = np.cumsum(count)
                at = np.repeat(span // length - (ends - count), count) + np.arange(ends[-1])
                hashes = span_hashes(prefix_hashes(np.frombuffer(text.encode(), np.uint8)), at, at + length)
                yield pa.record_batch(
                    [np.full(len(at), id_, np.int64), at, np.repeat(anchor, count), hashes.view(np.int64)], ["id", "at", "anchor", "string"]
                )

    spans = fragments_.groupBy("id").agg(F.collect_list(F.struct("span", "anchor")).alias("spans"))
    strings = documents.join(spans, "id").select("id", "text", "spans").mapInArrow(to_strings, "id long, at long, anchor long, string long")
    strings = stored(strings, "repeat-strings")
    place = F.struct("id", "at")
    known = strings.groupBy("anchor", "string").agg(F.min(place).alias("earliest"), F.count("*").alias("times")).where("times > 1")
    later = strings.join(stored(known.drop("times"), "repeat-known"), ["anchor", "string"]).where(place > F.col("earliest"))
    return later.select("id", F.col("at").alias("first"), F.col("at").alias("last"))


def find_repeats(documents: DataFrame, length: int) -> DataFrame:
    """Stretches of string starts that repeat (``id``, ``first``, ``last``) in ``id`` and ``text``."""

    def to_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = np.asarray(batch["id"])
            for part in slices(batch["text"]):
                doc, first, last, *hashes = fragments(part.data, part.starts, part.ends, length)
                yield pa.record_batch(
                    [ids[part.first + doc], first * length + (last - first), *(h.view(np.int64) for h in hashes)],
                    ["id", "span", "anchor", "content", "before", "after"],
                )

    found = documents.mapInArrow(to_fragments, "id long, span long, anchor long, content long, before long, after long")
    # Written keys leave the joins free to split a frequent anchor over several tasks.
    repeated = found.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1").select("anchor")
    found = stored(found.join(stored(repeated, "repeat-anchors"), "anchor"), "repeat-fragments")
    classes = found.groupBy("anchor", "content").agg(F.min(F.struct("id", "span", "before", "after")).alias("leader"))
    classes = stored(classes.select("anchor", "content", "leader.*"), "repeat-classes")
    sides = classes.select("id", "span", "anchor", "content", F.explode(F.array("before", "after")).alias("side")).where("side <> 0")
    shared = sides.groupBy("side").agg(F.min("content").alias("least"), F.max("content").alias("most")).where("least < most")
    leading = stored(sides.join(stored(shared.select("side"), "repeat-sides"), "side", "left_semi").select("id", "span", "anchor").distinct(), "repeat-leaders")
    first = F.floor(F.col("span") / length).cast("long")
    later = found.join(classes.select("id", "span"), ["id", "span"], "left_anti")
    later = later.select("id", first.alias("first"), (first + F.col("span") % length).alias("last"))
    crowded = leading.groupBy("anchor").agg(F.count("*").alias("times")).where(F.col("times") > SHARD)
    crowded = stored(crowded.select("anchor"), "repeat-crowded-anchors")
    if not crowded.isEmpty():
        later = later.union(repeated_strings(documents, leading.join(crowded, "anchor", "left_semi"), length))
        leading = stored(leading.join(crowded, "anchor", "left_anti"), "repeat-other-leaders")
    leaders = leading.groupBy("id").agg(F.collect_list(F.struct("span", "anchor")).alias("leaders"))

    def to_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for id_, text, spans in zip(*(batch[c].to_pylist() for c in ("id", "text", "leaders")), strict=True):
                data = text.encode()
                first = [s["span"] // length for s in spans]
                last = [s["span"] // length + s["span"] % length for s in spans]
                yield pa.record_batch(
                    [
                        pa.array([id_] * len(spans), pa.int64()),
                        pa.array(first, pa.int64()),
                        pa.array([s["anchor"] for s in spans], pa.int64()),
                        pa.array([data[a : b + length] for a, b in zip(first, last, strict=True)], pa.binary()),
                    ],
                    ["id", "first", "anchor", "content"],
                )

    contents = documents.join(leaders, "id").select("id", "text", "leaders").mapInArrow(to_contents, "id long, first long, anchor long, content binary")
    shards = max(1, leading.count() // SHARD)

    def to_repeats(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["id", "first"], ignore_index=True)
        found = repeated_starts(shard["content"].tolist(), np.arange(len(shard)), length)
        ids, firsts = shard["id"].tolist(), shard["first"].tolist()
        rows = [(ids[i], firsts[i] + a, firsts[i] + b) for i, runs in enumerate(found) for a, b in runs]
        return pd.DataFrame(rows, columns=["id", "first", "last"])

    shard = F.pmod(F.xxhash64("anchor"), F.lit(shards)).alias("shard")
    inside = contents.groupBy(shard).applyInPandas(to_repeats, "id long, first long, last long")
    return later.union(inside)


def remove_repeats(documents: DataFrame, length: int = 100, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without the bytes of repeated strings.

    Returns ``key``, ``n_bytes``, ``spans`` (removed byte ranges, maximal and in order),
    ``kept``, the other bytes joined, and ``kept_text``, the same without the rests of
    characters that a cut went through. Strings never cross documents. Null texts count
    as empty; empty and short texts keep everything.
    """
    documents = documents.select(F.col(key).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = find_repeats(documents, length).groupBy("id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    spans = stored(spans, "repeat-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept, texts = [], [], [], []
            for text, runs in zip(batch["text"].to_pylist(), batch["runs"].to_pylist(), strict=True):
                data, merged, left, at = text.encode(), [], [], 0
                for a, b in sorted((r["first"], r["last"] + length) for r in runs or ()):
                    if merged and a <= merged[-1][1]:
                        merged[-1][1] = max(b, merged[-1][1])
                    else:
                        merged.append([a, b])
                for a, b in merged:
                    left.append(data[at:a])
                    at = b
                rest = b"".join([*left, data[at:]]) if merged else data
                sizes.append(len(data))
                kept.append(rest)
                texts.append(rest.decode("utf-8", "ignore") if merged else text)
                spans.append([{"start": a, "end": b} for a, b in merged])
            yield pa.record_batch(
                [batch["id"], pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary()), pa.array(texts, pa.string())],
                ["id", "n_bytes", "spans", "kept", "kept_text"],
            )

    schema = "id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary, kept_text string"
    cut_texts = documents.join(spans, "id", "left").select("id", "text", "runs").mapInArrow(cut, schema)
    return cut_texts.withColumnRenamed("id", key)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to 100-byte strings that start earlier in the corpus."""
    cut = remove_repeats(table(spark, folder, "documents").select("doc_id", "text"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
