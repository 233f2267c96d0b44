"""SentencePiece encoding with seeded merge dropout, and decoding.

Works with byte-pair models that have byte fallback. Encoding starts from single
characters and merges the adjacent pair with the best score until none is left.
With dropout, each candidate merge is skipped for good if its keyed hash falls
under the rate. The hash covers the seed, the document, its copy, the word's place in
the text and the place of the merge in the word. So reruns agree, each occurrence of a
word has a segmentation of its own, and any of them decodes to the text.

Merges never cross the start of a word, so each distinct word of a slice is segmented
once without dropout. Occurrences of which none of those merges is dropped share the
result; the others are segmented one by one.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from stellate.llm.tables import free_name, table
from stellate.llm.text import mix, prefix_hashes, slices, span_hashes

SPACE = 0x2581
MODEL = "piece_bpe_32k.model"
#: Longer words are merged one at a time from a heap.
LONG = 64
#: Bytes of text that are segmented at a time.
SLICE = 1 << 19
#: Occurrences of words whose merges are looked at together.
OCCURRENCES = 1 << 15
NEVER = np.int64(1) << 30

_STEPS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)


class Vocabulary(NamedTuple):
    """Pieces of a model: single characters, mergeable pairs, and the bytes that each id stands for."""

    characters: np.ndarray
    character_ids: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray
    rank: np.ndarray
    bytes_: np.ndarray
    spelled: np.ndarray
    spelled_at: np.ndarray


def load_vocabulary(path: str) -> Vocabulary:
    """Read a model file on the driver; tasks get the arrays, not the file."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(size)]
    plain = {names[i]: i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))}
    space = chr(SPACE)
    if any(space in name.lstrip(space) for name in plain):
        raise ValueError("pieces that run over the end of a word aren't supported")
    single = sorted((ord(name), i) for name, i in plain.items() if len(name) == 1)
    score = np.array([model.get_score(i) for i in range(size)])
    pairs = sorted(
        (plain[name[:at]] * size + plain[name[at:]], i)
        for name, i in plain.items()
        for at in range(1, len(name))
        if name[:at] in plain and name[at:] in plain
    )
    byte_ids = np.array([model.piece_to_id(f"<0x{b:02X}>") for b in range(256)], np.int32)
    spelled = [name.replace(space, " ").encode() if name in plain else b"" for name in names]
    for b, i in enumerate(byte_ids):
        spelled[i] = bytes([b])
    return Vocabulary(
        np.array([c for c, _ in single], np.uint32),
        np.array([i for _, i in single], np.int32),
        np.array([p for p, _ in pairs], np.int64),
        np.array([i for _, i in pairs], np.int32),
        np.unique(-score, return_inverse=True)[1].astype(np.int64),
        byte_ids,
        np.frombuffer(b"".join(spelled), np.uint8),
        np.r_[0, np.cumsum([len(s) for s in spelled])],
    )


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Positions of the stretches [start, start + count), one after the other."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)


def dropped(key: np.ndarray, places: tuple, dropout: float) -> np.ndarray:
    """Whether the merge of two pieces with these begins and ends is skipped."""
    for place, step in zip(places, _STEPS, strict=True):
        key = key + place.astype(np.uint64) * np.uint64(step)
    return (mix(key) >> np.uint64(11)).astype(float) / 2.0**53 < dropout


def candidates(
    vocabulary: Vocabulary, left: np.ndarray, right: np.ndarray, key: np.ndarray, places: tuple, dropout: float
) -> tuple[np.ndarray, np.ndarray]:
    """Rank and merged id of adjacent pieces; ``NEVER`` where they can't merge or their merge is dropped."""
    size = len(vocabulary.rank)
    wanted = np.where((left >= 0) & (right >= 0), left.astype(np.int64) * size + right, -1)
    at = np.minimum(np.searchsorted(vocabulary.pairs, wanted), len(vocabulary.pairs) - 1)
    merged = vocabulary.merged[at]
    rank = np.where(vocabulary.pairs[at] == wanted, vocabulary.rank[merged], NEVER)
    if dropout:
        rank[dropped(key, places, dropout)] = NEVER
    return rank, merged


def merge_words(vocabulary: Vocabulary, ids: np.ndarray, starts: np.ndarray, key: np.ndarray, dropout: float, merges: list | None = None) -> tuple[np.ndarray, ...]:
    """Merge all words side by side, each word's best pair in every round. Returns word, place and id of each piece.

    ``merges`` collects the word, begin, middle and end of each merge made.
    """
    length = np.diff(np.r_[starts, len(ids)])
    word = np.repeat(np.arange(len(starts)), length)
    begin = np.arange(len(ids)) - np.repeat(starts, length)
    end = begin + 1
    last = np.r_[word[1:] != word[:-1], np.ones(min(1, len(word)), bool)]
    following = np.minimum(np.arange(len(ids)) + 1, len(ids) - 1)
    rank, merged = candidates(vocabulary, ids, ids[following], key[word], (begin, end, end[following]), dropout)
    rank[last] = NEVER
    done = []
    while len(word):
        heads = np.flatnonzero(np.r_[True, word[1:] != word[:-1]])
        best = np.minimum.reduceat((rank << 32) + np.arange(len(rank)), heads)
        open_ = best >> 32 < NEVER
        if not open_.all():
            keep = np.repeat(open_, np.diff(np.r_[heads, len(word)]))
            done.append((word[~keep], begin[~keep], ids[~keep]))
            place = np.cumsum(keep) - 1
            word, begin, end, ids, rank, merged = (x[keep] for x in (word, begin, end, ids, rank, merged))
            at = place[best[open_] & 0xFFFFFFFF]
        else:
            at = best & 0xFFFFFFFF
        if not len(word):
            break
        if merges is not None:
            merges.append((word[at], begin[at], end[at], end[at + 1]))
        ids[at], end[at], rank[at] = merged[at], end[at + 1], NEVER
        keep = np.ones(len(word), bool)
        keep[at + 1] = False
        at = at - np.arange(len(at))
        word, begin, end, ids, rank, merged = (x[keep] for x in (word, begin, end, ids, rank, merged))
        left = np.r_[at[at > 0] - 1, at[at < len(word) - 1]]
        left = left[word[left] == word[left + 1]]
        rank[left], merged[left] = candidates(
            vocabulary, ids[left], ids[left + 1], key[word[left]], (begin[left], end[left], end[left + 1]), dropout
        )
    if not done:
        return word, begin, ids
    word, begin, ids = (np.concatenate(x) for x in zip(*done, strict=True))
    order = np.argsort(word, kind="stable")
    return word[order], begin[order], ids[order]


def merge_long(vocabulary: Vocabulary, ids: np.ndarray, key: np.uint64, dropout: float) -> tuple[np.ndarray, np.ndarray]:
    """Merge one word from a heap of candidates. Returns place and id of each piece."""
    n = len(ids)
    ids, after, before = ids.tolist(), list(range(1, n + 1)), list(range(-1, n - 1))
    place = np.arange(n - 1)
    rank, merged = candidates(
        vocabulary, np.array(ids[:-1]), np.array(ids[1:]), np.full(n - 1, key), (place, place + 1, place + 2), dropout
    )
    agenda = [(r, i, i + 1, i + 2, m) for i, (r, m) in enumerate(zip(rank.tolist(), merged.tolist(), strict=True)) if r < NEVER]
    heapq.heapify(agenda)
    gone = [False] * n
    while agenda:
        _, i, j, end, new = heapq.heappop(agenda)
        if gone[i] or after[i] != j or j >= n or after[j] != end:
            continue
        ids[i], gone[j], after[i] = new, True, end
        if end < n:
            before[end] = i
        for a in (before[i], i):
            if a >= 0 and after[a] < n:
                b = after[a]
                r, m = candidates(
                    vocabulary, np.array([ids[a]]), np.array([ids[b]]), np.array([key]), tuple(np.array([x]) for x in (a, b, after[b])), dropout
                )
                if r[0] < NEVER:
                    heapq.heappush(agenda, (int(r[0]), a, b, after[b], int(m[0])))
    left = np.flatnonzero(~np.array(gone))
    return left, np.array(ids, np.int32)[left]


def segment(vocabulary: Vocabulary, flat: np.ndarray, length: np.ndarray, key: np.ndarray, dropout: float, merges: list | None = None) -> tuple:
    """Ids of words that stand one after the other in ``flat``, and how many each word has."""
    found = np.minimum(np.searchsorted(vocabulary.characters, flat), len(vocabulary.characters) - 1)
    ids = np.where(vocabulary.characters[found] == flat, vocabulary.character_ids[found], -1).astype(np.int32)
    word_at = np.cumsum(length) - length
    short = np.flatnonzero(length <= LONG)
    inside = spread(word_at[short], length[short])
    made = None if merges is None else []
    word, begin, piece = merge_words(vocabulary, ids[inside], np.cumsum(length[short]) - length[short], key[short], dropout, made)
    if made:
        merges.extend((short[w], *places) for w, *places in made)
    pieces = [(short[word], begin, piece)]
    for w in np.flatnonzero(length > LONG):
        begin, piece = merge_long(vocabulary, ids[word_at[w] : word_at[w] + length[w]], key[w], dropout)
        pieces.append((np.full(len(piece), w), begin, piece))
    word, begin, piece = (np.concatenate(x) for x in zip(*pieces, strict=True))
    order = np.argsort(word, kind="stable")
    word, begin, piece = word[order], begin[order], piece[order]
    piece, word = fall_back(vocabulary, piece, word, flat[word_at[word] + begin] if len(word) else flat)
    return piece, np.bincount(word, minlength=len(length))


def changed_words(which: np.ndarray, key: np.ndarray, length: np.ndarray, merges: list, dropout: float) -> np.ndarray:
    """Occurrences (of the distinct words ``which``) that lose one of their word's merges; long words always count."""
    changed = length[which] > LONG
    if merges:
        word, *places = (np.concatenate(x) for x in zip(*merges, strict=True))
        order = np.argsort(word, kind="stable")
        places = [p[order] for p in places]
        count = np.bincount(word, minlength=len(length))
        first = np.cumsum(count) - count
        for at in range(0, len(which), OCCURRENCES):
            part = np.arange(at, min(at + OCCURRENCES, len(which)))
            merge = spread(first[which[part]], count[which[part]])
            one = np.repeat(part, count[which[part]])
            changed[one[dropped(key[one], tuple(p[merge] for p in places), dropout)]] = True
    return np.flatnonzero(changed)


def encode_texts(vocabulary: Vocabulary, column: pa.Array, document: np.ndarray, dropout: float, seed: int) -> Iterator[tuple]:
    """For each slice of texts: first row, offsets of the rows' ids, and the ids. ``document`` has a hash for each row."""
    for part in slices(column, SLICE):
        points = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        at = np.r_[0, np.cumsum((part.data & 0xC0) != 0x80)]
        filled = np.flatnonzero(part.starts < part.ends)
        # A raw U+2581 is told from a space by an id of its own, so that it decodes to itself.
        points = np.where(points == SPACE, np.uint32(0x110000), np.where(points == 0x20, np.uint32(SPACE), points))
        points = np.insert(points, at[part.starts[filled]], np.uint32(SPACE))
        heads = at[part.starts[filled]] + np.arange(len(filled))
        starts = points == SPACE
        starts[1:] &= points[:-1] != SPACE
        starts[heads] = True
        starts = np.flatnonzero(starts)
        ends = np.r_[starts[1:], len(points)][: len(starts)]
        nth = np.searchsorted(heads, starts, "right") - 1
        row = filled[nth] if len(filled) else starts
        words = span_hashes(prefix_hashes(points), starts, ends)
        _, first, which = np.unique(words, return_index=True, return_inverse=True)
        length, merges = (ends - starts)[first], [] if dropout else None
        out, count = segment(vocabulary, points[spread(starts[first], length)], length, words[first], 0, merges)
        begin, count_of = (np.cumsum(count) - count)[which], count[which]
        if dropout and len(starts):
            place = (starts - heads[nth]).astype(np.uint64)
            keys = mix(mix(document[part.first + row] + np.uint64(seed * _STEPS[0] % 2**64)) + place * np.uint64(_STEPS[1]))
            changed = changed_words(which, keys, length, merges, dropout)
            size = (ends - starts)[changed]
            own, count = segment(vocabulary, points[spread(starts[changed], size)], size, keys[changed], dropout)
            begin[changed], count_of[changed] = len(out) + np.cumsum(count) - count, count
            out = np.r_[out, own]
        yield part.first, np.r_[0, np.cumsum(np.bincount(row, count_of, len(part.ends)))].astype(np.int64), out[spread(begin, count_of)]


def fall_back(vocabulary: Vocabulary, piece: np.ndarray, word: np.ndarray, point: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spell characters without a piece as bytes."""
    unknown = np.flatnonzero(piece < 0)
    if not len(unknown):
        return piece, word
    spelled = [chr(SPACE if p == 0x110000 else p).encode() for p in point[unknown].tolist()]
    count = np.ones(len(piece), np.int64)
    count[unknown] = [len(s) for s in spelled]
    out = np.repeat(piece, count)
    out[out < 0] = vocabulary.bytes_[np.frombuffer(b"".join(spelled), np.uint8)]
    return out, np.repeat(word, count)


def encode_pieces(
    documents: DataFrame, model: str, dropout: float = 0.1, seed: int = 0, key: str = "doc_id", text: str = "text", into: str = "pieces",
    copy: str | None = None,
) -> DataFrame:
    """Add the piece ids of each text as column ``into``, replacing an earlier one.

    A null text has null ids, an empty one none. With ``dropout`` 0 the ids are those
    of the model's own encoder, except that a raw U+2581 stays itself. Where documents
    are repeated, the column ``copy`` tells their copies apart, so that each is segmented
    in its own way.
    """
    vocabulary = load_vocabulary(model)
    documents = documents.drop(into)
    keyed = free_name(documents, "document_hash")
    schema = StructType([*documents.schema.fields, StructField(into, ArrayType(IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            document = np.asarray(batch[keyed]).view(np.uint64)
            batch = batch.drop_columns([keyed])
            for first, offsets, ids in encode_texts(vocabulary, batch[text], document, dropout, seed):
                part = batch.slice(first, len(offsets) - 1)
                lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids, mask=part[text].is_null())
                yield pa.record_batch([*part.columns, lists], [*part.schema.names, into])

    document = F.xxhash64(F.lit(seed), F.col(key), *([F.col(copy)] if copy else []))
    return documents.withColumn(keyed, document).mapInArrow(encode, schema)


def decode_pieces(encoded: DataFrame, model: str, pieces: str = "pieces", into: str = "decoded") -> DataFrame:
    """Add the text that each list of piece ids spells as column ``into``; null for null."""
    vocabulary = load_vocabulary(model)
    encoded = encoded.drop(into)
    schema = StructType([*encoded.schema.fields, StructField(into, StringType())])
    length = np.diff(vocabulary.spelled_at)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for ids in batch[pieces]:
                ids = None if not ids.is_valid else np.asarray(ids.values)
                spelled = None if ids is None else vocabulary.spelled[spread(vocabulary.spelled_at[ids], length[ids])].tobytes()
                texts.append(None if spelled is None else spelled[1:].decode("utf-8", "replace"))
            yield pa.record_batch([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, into])

    return encoded.mapInArrow(decode, schema)


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Piece ids of every document, their number, and the checksum of the text that they decode to."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    encoded = encode_pieces(table(spark, folder, "documents").select("doc_id", "text"), model)
    decoded = decode_pieces(encoded, model)
    return decoded.select(
        "doc_id",
        "pieces",
        F.coalesce(F.size("pieces"), F.lit(0)).cast("long").alias("n_pieces"),
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"),
    )
