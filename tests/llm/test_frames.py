"""Text operators on small frames with nulls, empty texts, copies and further columns."""

import hashlib

import numpy as np

from stellate.llm import hamming, jaccard, licenses, links, mixture, packing, repeats, vectors
from stellate.session import stored

PASSAGE = "".join(f"passage part {i} of a long text; " for i in range(8))
TEXTS = [(1, None), (2, ""), (3, "short"), (4, "one " + PASSAGE), (5, "two " + PASSAGE + "end"), (6, "one " + PASSAGE), (7, " ")]


def documents(spark, rows=TEXTS):
    return spark.createDataFrame([(i, t, "s" if i % 2 else None, i) for i, t in rows], "doc_id long, text string, source string, size long")


def scanned(rows):
    """Checksum of what a scan for earlier 100-byte strings keeps of each text."""
    seen, want = set(), {}
    for key, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        want[key] = hashlib.sha256(bytes(b for b, g in zip(data, gone, strict=True) if not g)).hexdigest()
    return want


def test_repeats_are_cut_as_by_a_scan(spark):
    cut = repeats.remove_repeats(documents(spark)).collect()
    assert {r["doc_id"]: hashlib.sha256(r["kept"]).hexdigest() for r in cut} == scanned(TEXTS)


def test_passage_between_other_texts_does_not_fill_one_suffix_array(spark, monkeypatch):
    whole = repeats.repeated_starts

    def bounded(contents, order, length):
        assert len(contents) < 60
        return whole(contents, order, length)

    monkeypatch.setattr(repeats, "SHARD", 10)
    monkeypatch.setattr(repeats, "repeated_starts", bounded)
    around = np.random.default_rng(6).integers(10**17, 10**18, (120, 2, 8)).astype(str)
    rows = [(i, " ".join(before) + PASSAGE + " ".join(after)) for i, (before, after) in enumerate(around)]
    cut = repeats.remove_repeats(documents(spark, rows)).collect()
    assert {r["doc_id"]: hashlib.sha256(r["kept"]).hexdigest() for r in cut} == scanned(rows)


def test_jaccard_classes(spark):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.jaccard_classes(documents(spark), 4, 85).collect()}
    assert [found[i] for i in (1, 2, 3, 7)] == [(0, 1), (0, 2), (1, 3), (0, 7)]
    assert found[4][1] == found[5][1] == found[6][1] == 4


def test_shards_and_mixture(spark):
    packed = packing.pack_documents(documents(spark), shards=2).toPandas()
    assert sorted(packed.doc_id) == [1, 2, 3, 4, 5, 6, 7]
    assert all(sorted(g) == list(range(len(g))) for _, g in packed.groupby("shard")["slot"])
    mixed = mixture.mix_sources(documents(spark))
    assert mixed.columns == ["doc_id", "text", "source", "size"]
    assert mixed.groupBy("doc_id").count().agg({"count": "max"}).first()[0] <= 2
    copies = mixture.mix_sources(documents(spark), copy="copy")
    assert copies.count() == copies.select("doc_id", "copy").distinct().count() > copies.select("doc_id").distinct().count()
    assert mixture.mix_sources(documents(spark, [])).count() == packing.pack_documents(documents(spark, [])).count() == 0


def test_vectors(spark):
    one, near, far = [1.0] * 64, [1.0] * 62 + [1.5, 0.5], [1.0, -1.0] * 32
    rows = [(1, one), (2, one), (3, near), (4, far), (5, None), (6, [0.0] * 64), (7, [None, *one[1:]]), (8, [float("nan"), *one[1:]])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.near_vectors(frame).collect()}
    assert found == {1: (2, 1), 2: (2, 1), 3: (2, 1), **{i: (0, i) for i in range(4, 9)}}
    closest = hamming.top_k(frame, frame.where("vec_id = 1"), k=1).collect()
    assert [(r["neighbour_id"], r["distance"]) for r in closest] == [(2, 0)]


def test_licenses(spark):
    templates = spark.createDataFrame(licenses.TEMPLATES, "license string, notice string")
    rows = [(1, None), (2, ""), (3, "no license here at all"), (4, PASSAGE + "\nLicensed under the Apache License, Version 2.0.\n" + PASSAGE)]
    assert [(r["doc_id"], r["license"]) for r in licenses.scan_licenses(documents(spark, rows), templates).collect()] == [(4, "Apache-2.0")]


def test_unchanged_notices_are_found_at_every_offset(spark):
    templates = spark.createDataFrame(licenses.notices(), "license string, notice string")
    filler = [f"w{i}" for i in range(400)]
    rows = [(1000 * n + at, " ".join([*filler[:at], notice, *filler[at:]]))
            for n, (_, notice) in enumerate(licenses.TEMPLATES) for at in range(0, 130, 3)]
    found = {(r["doc_id"], r["license"]): r["position"] for r in licenses.scan_licenses(documents(spark, rows), templates).collect()}
    assert found == {(i, licenses.TEMPLATES[i // 1000][0]): i % 1000 for i, _ in rows}


def test_changed_notices_keep_the_share_of_their_shingles(spark):
    long = [(name, notice.split()) for name, notice in licenses.TEMPLATES if len(notice.split()) > 32]
    templates = spark.createDataFrame([(name, " ".join(words)) for name, words in long], "license string, notice string")
    filler = [f"w{i}" for i in range(300)]
    # made up for the test: every notice with its tenth word replaced, at different places of a text
    rows = [(100 * n + at, " ".join([*filler[: 7 * at], *words[:9], "replaced", *words[10:], *filler[7 * at:]]))
            for n, (_, words) in enumerate(long) for at in range(20)]
    found = {(r["doc_id"], r["license"]): r["containment"] for r in licenses.scan_licenses(documents(spark, rows), templates).collect()}
    assert {doc for doc, _ in found} == {doc for doc, _ in rows}
    for (doc, name), share in found.items():
        if name == long[doc // 100][0]:
            count = len(" ".join(long[doc // 100][1]).replace("-", " ").replace("/", " ").split()) - 4
            assert abs(share - (count - 5) / count) < 0.03


def test_whole_license_texts_and_spdx_lines(spark):
    templates = spark.createDataFrame(licenses.notices(), "license string, notice string")
    names = sorted(path.stem for path in licenses.TEXTS.glob("*.txt"))
    rows = [(i, PASSAGE + (licenses.TEXTS / f"{name}.txt").read_text()) for i, name in enumerate(names)]
    rows += [(90, "a b\n# SPDX-License-Identifier: (MIT OR GPL-2.0-or-later WITH Classpath-exception-2.0) AND ISC\nint x;")]
    found = {(r["doc_id"], r["license"]) for r in licenses.scan_licenses(documents(spark, rows), templates).collect()}
    assert found == {*enumerate(names), (90, "MIT"), (90, "GPL-2.0"), (90, "ISC")}


def test_closest_codes_equal_a_full_scan(spark):
    rng = np.random.default_rng(4)
    values = np.r_[rng.normal(size=(150, 40)), np.tile(rng.normal(size=(1, 40)), (30, 1)), 100 + rng.normal(size=(1, 40))]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, []), (902, [float("nan")] * 40), (903, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    codes = values > values.mean(axis=0)
    want = set()
    for i in range(0, len(codes), 10):
        far = (codes != codes[i]).sum(axis=1)
        others = sorted((d, j) for j, d in enumerate(far.tolist()) if j != i)[:5]
        want |= {(i, j, d, rank) for rank, (d, j) in enumerate(others, 1)}
    for sizes in ({}, {"block": 40, "group": 5}):
        found = hamming.top_k(frame, frame.where("vec_id % 10 = 0"), k=5, **sizes).collect()
        assert len(found) == len(want) and {tuple(r) for r in found} == want
    assert hamming.top_k(frame.limit(0), frame.limit(0)).count() == 0


def test_link_counts_equal_a_scan_of_all_pairs(spark):
    rng = np.random.default_rng(11)
    base = [[f"w{i}" for i in rng.integers(0, 10**6, 40)] for _ in range(4)]
    rows = [(0, None), (1, ""), (2, "one two")]
    for key in range(3, 120):
        words = list(base[key % 4])
        for _ in range(rng.integers(0, 3)):
            words[rng.integers(0, 40)] = f"x{rng.integers(0, 9)}"
        rows.append((key, " ".join(words)))
    sets = {k: {tuple(t.split()[i : i + 4]) for i in range(max(1, len(t.split()) - 3))} if t else set() for k, t in rows}
    want = {k: sum(j != k and bool(s) and 100 * len(s & r) >= 85 * len(s | r) for j, r in sets.items()) for k, s in sets.items()}
    found = jaccard.jaccard_classes(documents(spark, rows), 4, 85, count_links=True)
    assert {r["doc_id"]: r["n_links"] for r in found.collect()} == want and max(want.values()) > 3


def test_vectors_that_only_meet_in_a_bucket_do_not_connect_clusters(spark):
    rows = [(1, [1.0, 0.0]), (2, [0.0, 1.0]), (3, [0.1, 1.0]), (4, [-1.0, 0.0]), (5, [-1.0, 0.1, 0.0])]
    copies = spark.createDataFrame(rows, "id long, vector array<float>")
    buckets = spark.createDataFrame([(7, 1), (7, 2), (8, 2), (8, 3), (9, 3), (9, 4), (9, 2), (10, 4), (10, 5)], "bucket long, id long")
    assert [tuple(r) for r in vectors.close_pairs(buckets, copies, 0.9).collect()] == [(2, 3)]


def test_blocks_of_a_large_group_are_not_broadcast(spark):
    members = stored(spark.range(200).selectExpr("id", "0L AS component", "1 AS weight"), "members")
    joined = links.dealt_groups(members, 10).join(stored(spark.range(200), "ids"), "id")
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "leftHint=(strategy=merge)" in plan
