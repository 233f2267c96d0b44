"""Generic operators against brute-force versions on small hand-built rows."""

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stellate.functions.parse import feed_time, is_decimal_text, iso_date, trim_white_space
from stellate.functions.workdays import business_days_between
from stellate.operators.history import close_intervals, collapse_versions
from stellate.operators.hierarchy import ancestor_closure, cycle_members, farthest_ancestor, roll_up
from stellate.operators.keys import assign_keys, extend_registry
from stellate.operators.neighbours import with_neighbours
from stellate.operators.merge import delete_keys, latest_by, split_by_match_window, update_matched, upsert
from stellate.operators.quality import Rule, duplicate_keys, explode_messages, multiple_current, validate


def srt(items):
    return sorted(items, key=repr)


def rows(df, *cols):
    return srt(tuple(r[c] for c in cols) for r in df.collect())


def test_assign_keys_equals_sorted_positions(spark):
    rnd = random.Random(7)
    data = [(rnd.choice(["a", "b", None, "c"]), rnd.randint(0, 50), i) for i in range(3000)]
    df = spark.createDataFrame(data, "g string, v int, id int").repartition(13)
    keyed = assign_keys(df, [F.col("g").asc_nulls_first(), "v", "id"], "k", offset=100)
    got = {r["id"]: r["k"] for r in keyed.collect()}
    expected_order = sorted(data, key=lambda t: (t[0] is not None, t[0] or "", t[1], t[2]))
    want = {t[2]: 101 + i for i, t in enumerate(expected_order)}
    assert got == want


def test_assign_keys_on_empty_frame(spark):
    df = spark.createDataFrame([], "id int")
    assert assign_keys(df, ["id"], "k").count() == 0


def test_extend_registry_keeps_keys_and_appends(spark):
    first = extend_registry(None, spark.createDataFrame([("x", 2), ("y", 1)], "id string, d int"), ["id"], ["d", "id"], "k", 1000)
    assert rows(first, "id", "k") == [("x", 1002), ("y", 1001)]
    # an earlier-dated new id arrives later: old keys unchanged, new key is max + 1
    more = spark.createDataFrame([("x", 2), ("a", 0)], "id string, d int")
    second = extend_registry(first, more, ["id"], ["d", "id"], "k", 1000)
    assert rows(second, "id", "k") == [("a", 1003), ("x", 1002), ("y", 1001)]


def test_latest_by_nulls_lowest_and_repeats(spark):
    df = spark.createDataFrame(
        [("k", None, "z"), ("k", 1, "a"), ("k", 1, "b"), ("k", 1, "b"), ("m", None, "q"), (None, 5, "n")],
        "key string, t int, v string",
    )
    out = latest_by(df, ["key"], ["t"])
    assert rows(out, "key", "t", "v") == srt([("k", 1, "b"), ("m", None, "q"), (None, 5, "n")])


def test_upsert_replaces_inserts_and_replays(spark):
    target = spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "id int, v string, sk int")
    batch = spark.createDataFrame([(2, None, None), (3, "c", None)], "id int, v string, sk int")
    out = upsert(target, batch, ["id"], preserve=["sk"])
    assert rows(out, "id", "v", "sk") == [(1, "a", 10), (2, None, 20), (3, "c", None)]
    again = upsert(out, batch, ["id"], preserve=["sk"])
    assert rows(again, "id", "v", "sk") == rows(out, "id", "v", "sk")
    assert out.columns == target.columns


def test_upsert_only_newer(spark):
    target = spark.createDataFrame([(1, "new", 5), (2, "old", 1)], "id int, v string, t int")
    batch = spark.createDataFrame([(1, "stale", 3), (2, "fresh", 2)], "id int, v string, t int")
    out = upsert(target, batch, ["id"], newer="t")
    assert rows(out, "id", "v", "t") == [(1, "new", 5), (2, "fresh", 2)]


def test_update_matched_null_overwrites_and_no_insert(spark):
    target = spark.createDataFrame([(1, "a", 1), (2, "b", 2)], "id int, s string, n int")
    source = spark.createDataFrame([(1, None), (9, "z")], "id int, s string")
    out = update_matched(target, source, ["id"], ["s"])
    assert rows(out, "id", "s", "n") == [(1, None, 1), (2, "b", 2)]


def test_windowed_split_and_delete(spark):
    target = spark.createDataFrame([(1, dt.date(2024, 1, 1)), (2, dt.date(2026, 6, 1))], "id int, d date")
    batch = spark.createDataFrame([(1,), (2,), (3,)], "id int")
    allowed, refused = split_by_match_window(target, batch, ["id"], "d", F.lit("2026-05-01").cast("date"))
    assert rows(allowed, "id") == [(2,), (3,)] and rows(refused, "id") == [(1,)]
    kept = delete_keys(spark.createDataFrame([("a",), (None,), ("b",)], "id string"), spark.createDataFrame([("a",), (None,)], "id string"), ["id"])
    assert rows(kept, "id") == srt([(None,), ("b",)])


def test_close_intervals_keeps_given_ends(spark):
    d = dt.date
    df = spark.createDataFrame(
        [("v", d(2024, 1, 1), None), ("v", d(2024, 3, 1), d(2024, 6, 1)), ("v", d(2024, 6, 1), None), ("w", d(2024, 1, 1), None)],
        "id string, s date, e date",
    )
    out = close_intervals(df, "id", "s", "e", "cur", keep_given_ends=True)
    assert rows(out, "id", "s", "e", "cur") == [
        ("v", d(2024, 1, 1), d(2024, 3, 1), False), ("v", d(2024, 3, 1), d(2024, 6, 1), False),
        ("v", d(2024, 6, 1), None, True), ("w", d(2024, 1, 1), None, True),
    ]


def test_collapse_versions_only_on_change(spark):
    d = dt.date
    df = spark.createDataFrame(
        [(1, "v", "A", d(2020, 1, 1)), (2, "v", "A", d(2021, 1, 1)), (3, "v", None, d(2022, 1, 1)), (4, "v", None, d(2023, 1, 1)),
         (5, "v", "A", d(2024, 1, 1))],
        "k int, id string, make string, f date",
    )
    out = collapse_versions(df, "id", ["f", "k"], ["make"], "f", "t", "cur")
    assert rows(out, "k", "f", "t", "cur") == [
        (1, d(2020, 1, 1), d(2022, 1, 1), False), (3, d(2022, 1, 1), d(2024, 1, 1), False), (5, d(2024, 1, 1), None, True),
    ]


def brute_closure(parents):
    out = {}
    for node in parents:
        seen, chain, cur = {node}, [], parents.get(node)
        while cur is not None and cur not in seen:
            chain.append(cur)
            seen.add(cur)
            cur = parents.get(cur)
        for depth, anc in enumerate(chain, 1):
            out[(node, depth)] = anc
    return out


def test_ancestor_closure_matches_brute_force(spark):
    # a chain, a dangling parent, a two-node cycle with a tail, a self parent
    parents = {"r": None, "m": "r", "l": "m", "x": "ghost", "c1": "c2", "c2": "c1", "t": "c1", "s": "s", "u": "l"}
    edges = spark.createDataFrame(list(parents.items()), "dealer_id string, parent_dealer_id string")
    closure, cycles = ancestor_closure(edges)
    got = {(r["dealer_id"], r["depth"]): r["ancestor_id"] for r in closure.collect()}
    assert got == brute_closure(parents)
    members = rows(cycle_members(closure, cycles), "dealer_id", "cycle_length", "cycle_min_id")
    assert members == [("c1", 2, "c1"), ("c2", 2, "c1"), ("s", 1, "s")]
    roots = rows(farthest_ancestor(closure), "dealer_id", "root_dealer_id", "depth")
    assert ("u", "r", 3) in roots and ("x", "ghost", 1) in roots


def test_ancestors_of_a_long_chain_and_a_long_cycle(spark):
    size = 300
    chain = [(f"n{i}", f"n{i + 1}") for i in range(size)]
    ring = [(f"c{i}", f"c{(i + 1) % 13}") for i in range(13)] + [("tail", "c5")]
    closure, cycles = ancestor_closure(spark.createDataFrame(chain + ring, "dealer_id string, parent_dealer_id string"))
    depths = {(r["dealer_id"], r["ancestor_id"]): r["depth"] for r in closure.collect()}
    want = {(f"n{i}", f"n{j}"): j - i for i in range(size) for j in range(i + 1, size + 1)}
    want |= {(f"c{i}", f"c{j}"): (j - i) % 13 for i in range(13) for j in range(13) if i != j}
    want |= {("tail", f"c{j}"): (j - 5) % 13 + 1 for j in range(13)}
    assert depths == want
    assert rows(cycles, "dealer_id", "cycle_length") == srt([(f"c{i}", 13) for i in range(13)])


def test_roll_up_counts_each_descendant_once(spark):
    edges = spark.createDataFrame([("r", None), ("m", "r"), ("l", "m")], "dealer_id string, parent_dealer_id string")
    closure, _ = ancestor_closure(edges)
    own = spark.createDataFrame([("r", 1), ("m", 2), ("l", 4)], "dealer_id string, completed long")
    out = roll_up(closure, own, "dealer_id", "completed")
    assert rows(out, "dealer_id", "completed", "network_completed") == [("l", 4, 4), ("m", 2, 6), ("r", 1, 7)]


def test_validate_and_explode_in_rule_order(spark):
    df = spark.createDataFrame([(None, ""), ("a", ""), ("a", "x")], "id string, name string")
    rules = [Rule("id null", F.col("id").isNull()), Rule("name empty", F.col("name") == "", "warn")]
    out = validate(df, rules)
    assert rows(out, "id", "name", "errors", "rejected") == srt(
        [(None, "", ["id null", "name empty"], True), ("a", "", ["name empty"], False), ("a", "x", [], False)]
    )
    ex = explode_messages(df, rules, ["id"])
    assert sorted(tuple(r) for r in ex.collect() if r["id"] is None) == [(None, 1, "id null", "reject"), (None, 2, "name empty", "warn")]


def test_duplicate_keys_and_multiple_current(spark):
    df = spark.createDataFrame([(1, "a", True), (1, "b", True), (None, "c", None), (2, "a", True)], "k int, v string, cur boolean")
    assert rows(duplicate_keys(df, ["k"]), "k", "rows") == srt([(1, 2), (None, 1)])
    assert rows(multiple_current(df, "v", "cur"), "v", "current_rows") == [("a", 2)]


def test_strict_parsing(spark):
    df = spark.createDataFrame(
        [("2024-01-05", "2024-01-05T10:00:00", "1.50", "\t DLR1  "), ("2024-1-5", "2024-01-05 10:00:00", "1,500.00", " "),
         ("2024-13-01", "2024-01-05T25:00:00", "-15.00", None), (None, "n/a", "1h30", "x")],
        "d string, t string, n string, s string",
    )
    out = df.select(iso_date("d").alias("d"), feed_time("t").alias("t"), is_decimal_text("n").alias("n"), trim_white_space("s").alias("s")).collect()
    assert [r["d"] for r in out] == [dt.date(2024, 1, 5), None, None, None]
    assert [r["t"] for r in out] == [dt.datetime(2024, 1, 5, 10), dt.datetime(2024, 1, 5, 10), None, None]
    assert [r["n"] for r in out] == [True, False, True, False]
    assert [r["s"] for r in out] == ["DLR1", "", None, "x"]


def test_business_days_match_numpy(spark):
    rnd = random.Random(3)
    pairs = []
    for _ in range(2000):
        a = dt.date(2015, 1, 1) + dt.timedelta(days=rnd.randint(0, 4000))
        b = a + dt.timedelta(days=rnd.randint(-40, 400))
        pairs.append((a, b))
    df = spark.createDataFrame(pairs, "a date, b date").select("a", "b", business_days_between("a", "b").alias("n"))
    for r in df.collect():
        a, b = r["a"], r["b"]
        # weekdays in [start, end), negated over [end, start) when the range runs backwards
        want = int(np.busday_count(a, b)) if b >= a else -int(np.busday_count(b, a))
        assert r["n"] == want, (a, b)


def test_neighbours_across_partitions_of_a_hot_key(spark):
    # one key holds most rows, so range partitioning splits it over many tasks
    rnd = random.Random(11)
    data = [("hot", i, rnd.randint(0, 3)) for i in range(4000)] + [(f"k{j}", i, j) for j in range(50) for i in range(3)]
    df = spark.createDataFrame(data, "key string, t int, v int").repartition(17)
    out = with_neighbours(df, "key", ["t"], ["t", "v"])
    got = {(r["key"], r["t"]): (r["_prev_t"], r["_prev_v"], r["_next_t"], r["_prev__exists"], r["_next__exists"]) for r in out.collect()}
    by_key = {}
    for k, t_, v in data:
        by_key.setdefault(k, []).append((t_, v))
    for k, items in by_key.items():
        items.sort()
        for i, (t_, v) in enumerate(items):
            prev = items[i - 1] if i > 0 else (None, None)
            nxt = items[i + 1] if i + 1 < len(items) else (None, None)
            assert got[(k, t_)] == (prev[0], prev[1], nxt[0], i > 0, i + 1 < len(items))


def test_contract_breaches_and_wrong_types(spark):
    from stellate.operators.contracts import Column, breaches, offending_rows, require_columns
    from stellate.operators.quality import CheckFailed

    contract = [Column("id", "bigint", not_null=True), Column("name", "string", max_length=3)]
    rows = spark.createDataFrame([(1, "é  "), (None, "abcd"), (2, None), (3, "abcde")], "id long, name string")
    require_columns(rows.withColumn("more", rows["id"]), contract, "t")
    assert {tuple(r) for r in breaches(rows, contract, "t").collect()} == {("t", "id", "REQUIRED", 1), ("t", "name", "TOO_LONG", 2)}
    assert sorted(r["broken"] for r in offending_rows(rows, contract, "t").collect()) == [["id REQUIRED", "name TOO_LONG"], ["name TOO_LONG"]]
    assert breaches(rows.limit(0), contract, "t").count() == 0
    for wrong in (rows.drop("name"), rows.withColumn("id", rows["id"].cast("int"))):
        with pytest.raises(CheckFailed):
            require_columns(wrong, contract, "t")


def test_feed_times_are_cast_and_not_read_by_a_format(spark):
    rows = [("2024-02-29T23:59:59", "2024-02-29"), ("2023-02-29 10:00:00", "2023-02-29"), ("2024-01-01 24:00:00", "2024-1-01")]
    out = spark.createDataFrame(rows, "t string, d string").select(feed_time("t").cast("string").alias("t"), iso_date("d").cast("string").alias("d"))
    assert [tuple(r) for r in out.collect()] == [("2024-02-29 23:59:59", "2024-02-29"), (None, None), (None, None)]
    assert "gettimestamp" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_numbering_computes_its_rows_once(spark):
    computed = spark.sparkContext.accumulator(0)

    def seen(rows):
        for batch in rows:
            computed.add(len(batch))
            yield batch

    rows = spark.range(500).mapInPandas(seen, "id long")
    keyed = assign_keys(rows, ["id"], "key", 10)
    assert computed.value == 500
    assert [tuple(r) for r in keyed.orderBy("id").collect()] == [(i, i + 11) for i in range(500)]
