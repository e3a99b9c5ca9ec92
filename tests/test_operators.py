"""Operators checked against brute-force versions on small, odd inputs."""

import bisect
import datetime as dt
import itertools
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from martlet.functions.exact import round_ratio
from martlet.operators.baskets import pair_counts
from martlet.operators.temporal import asof_intervals, asof_join, in_pieces, interval_join, latest_per_key, latest_per_rare_key

T0 = dt.datetime(2023, 1, 1)


def ts(h):
    return T0 + dt.timedelta(hours=h)


def test_round_ratio_matches_exact_rounding(spark):
    rng = random.Random(7)
    cases = [(n, d) for n in range(-60, 61) for d in (1, 2, 3, 4, 7, 8, 40, 400)]
    cases += [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(300)] + [(5, 0), (None, 3)]
    df = spark.createDataFrame(cases, "n long, d long")
    got = {(r["n"], r["d"]): (r["r2"], r["r3"]) for r in df.select(
        "n", "d", round_ratio(F.col("n"), F.col("d"), 2).alias("r2"),
        round_ratio(F.col("n"), F.col("d"), 3).alias("r3")).collect()}

    def exact(n, d, k):
        if n is None or d == 0:
            return None
        q = Fraction(n, d) * 10**k
        r = int(abs(q) + Fraction(1, 2))  # half away from zero
        return float(Fraction(r if q >= 0 else -r, 10**k))

    for n, d in cases:
        assert got[(n, d)] == (exact(n, d, 2), exact(n, d, 3)), (n, d)


def test_asof_join_matches_brute_force(spark):
    rng = random.Random(3)
    versions = []
    for item in "abc":
        for i in range(8):
            versions.append((item, ts(rng.randint(0, 30)), f"id{rng.randint(0, 3)}", rng.choice([None, 1.0, 2.0, 3.0])))
    versions.append(("a", ts(5), "id9", 4.0))
    versions.append(("a", ts(5), "id9", 4.0))  # an exact repeat
    facts = [(k, item, ts(rng.randint(-2, 35))) for k, item in enumerate("aabbccdaa" * 4)]
    facts += [(100, "a", ts(5))]  # exactly at a version time
    vdf = spark.createDataFrame(versions, "item string, t timestamp, id string, price double").where("price IS NOT NULL")
    fdf = spark.createDataFrame(facts, "k int, item string, at timestamp")
    order = [F.col("t"), F.col("id"), F.col("price").asc_nulls_first()]
    got = {r["k"]: r["price"] for r in asof_join(
        fdf, asof_intervals(vdf, "item", "t", order, ["price"]), "item", "at").collect()}
    want = {}
    for k, item, at in facts:
        cands = [v for v in versions if v[0] == item and v[3] is not None and v[1] <= at]
        if cands:
            want[k] = max(cands, key=lambda v: (v[1], v[2], v[3]))[3]
    assert got == want


def test_interval_join_matches_brute_force(spark):
    rng = random.Random(11)
    wins = []
    for item in "xyz":
        for _ in range(10):
            s = rng.randint(0, 40)
            wins.append((item, ts(s), ts(s + rng.choice([0, 0, 1, 2, 5, 30]))))
    wins.append(("open", ts(3), None))
    df = spark.createDataFrame(wins, "item string, s timestamp, e timestamp")
    facts = [(item, ts(h) + dt.timedelta(minutes=m)) for item in ("x", "y", "z", "q", "open") for h in range(-1, 48) for m in (0, 30)]
    probes = spark.createDataFrame(facts, "item string, at timestamp")
    want = Counter((i, at, s, e) for i, at in facts for w, s, e in wins if w == i and s <= at and (e is None or at < e))
    assert Counter(map(tuple, interval_join(probes, df, "item", "at", "s", "e").collect())) == want
    unmatched = Counter((i, at, None, None) for i, at in facts if not any(k[:2] == (i, at) for k in want))
    assert Counter(map(tuple, interval_join(probes, df, "item", "at", "s", "e", how="left").collect())) == want + unmatched


def test_a_key_with_many_prices_costs_about_the_sum(spark):
    """10,000 prices and 100,000 facts of one item: few candidates a fact, and the right price for each."""
    prices = spark.range(10_000).select(
        F.lit("hot").alias("item"), F.timestamp_seconds(F.col("id") * 3600 + F.pmod(F.hash("id"), F.lit(3000))).alias("t"), F.col("id").alias("price"))
    prices = prices.union(spark.sql("SELECT 'cold', timestamp_seconds(5), 7L"))
    periods = asof_intervals(prices, "item", "t", [F.col("t")], ["price"])
    facts = spark.range(100_000).select(F.lit("hot").alias("item"), F.timestamp_seconds(F.col("id") * 360 + 3500).alias("at"))
    steps, cut = in_pieces(periods, "item", "_from", "_to")
    assert cut.count() <= 2 * 10_001 + 2
    candidates = facts.join(steps, "item").withColumn("_piece", F.expr("least((unix_micros(at) - _origin) div _step, _last)")).join(cut, ["item", "_piece"])
    assert candidates.count() < 4 * 100_000
    got = {(r["at"], r["price"]) for r in asof_join(facts, periods, "item", "at").collect()}
    times = sorted((r["t"], r["price"]) for r in prices.where("item = 'hot'").collect())
    ats = [r["at"] for r in facts.collect()]
    starts = [t for t, _ in times]
    assert got == {(at, times[bisect.bisect_right(starts, at) - 1][1]) for at in ats if at >= starts[0]}


def test_a_huge_basket_is_paired_block_by_block(spark):
    lines = spark.range(3000).select(F.lit("huge").alias("o"), F.format_string("%05d", F.col("id") % 2900).alias("item"))
    pairs = pair_counts(lines, "o", "item")
    total, twice = pairs.agg(F.sum("count"), F.count_if(F.col("count") > 1)).first()
    assert pairs.count() == 2900 * 2899 // 2
    assert total == 3000 * 2999 // 2 - 100  # all pairs of rows but those of one item with itself
    assert twice == 100 * 99 // 2 + 100 * 2800


def test_pair_counts_match_self_join(spark):
    rng = random.Random(5)
    lines = [(f"o{rng.randint(0, 30)}", rng.choice("abcdef")) for _ in range(200)]
    lines += [("big", k) for k in "abcabcdd"]
    df = spark.createDataFrame(lines, "o string, item string")
    got = {(r["item_a"], r["item_b"]): r["count"] for r in pair_counts(df, "o", "item").collect()}
    want = Counter()
    for (o1, a), (o2, b) in itertools.product(lines, lines):
        if o1 == o2 and a < b:
            want[(a, b)] += 1
    assert got == dict(want)


def test_latest_per_rare_key_groups_only_repeated_keys(spark):
    rows = [(k, o, o * 10) for k in ("a", None) for o in (1, 3, 2)] + [(f"k{i}", i, i) for i in range(50)]
    df = spark.createDataFrame(rows, "key string, o int, v int")
    got = latest_per_rare_key(df, "key", F.col("o"), ["v"])
    assert sorted(got.collect(), key=str) == sorted(latest_per_key(df, "key", F.col("o"), ["v"]).collect(), key=str)
    assert len(got.collect()) == 52
    # Rows themselves meet the repeated keys by broadcasts, without being shuffled.
    assert "SortMergeJoin" not in got._jdf.queryExecution().executedPlan().toString()


def test_latest_per_key_ignores_null_order(spark):
    df = spark.createDataFrame([("k", 1, "x"), ("k", None, "y"), ("k", 3, "z"), ("j", None, "w")],
                               "key string, o int, v string")
    got = {r["key"]: r["v"] for r in latest_per_key(df, "key", F.col("o"), ["v"]).collect()}
    assert got == {"k": "z", "j": None}


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_pairs_do_not_depend_on_partitioning(spark, partitions):
    lines = [(f"o{i % 13}", "abcde"[i % 5]) for i in range(120)]
    df = spark.createDataFrame(lines, "o string, item string").repartition(partitions)
    base = spark.createDataFrame(lines, "o string, item string").coalesce(1)
    assert sorted(pair_counts(df, "o", "item").collect()) == sorted(pair_counts(base, "o", "item").collect())


def test_scd2_intervals_match_a_plain_lead(spark):
    from martlet.operators.temporal import scd2_intervals
    rng = random.Random(9)
    rows = [("hot", ts(rng.randint(0, 24 * 40)), f"id{rng.randint(0, 5)}", rng.choice([None, 1.0, 2.0]))
            for _ in range(300)]
    rows += [("cold", ts(h), "id0", 1.0) for h in (0, 24, 24, 200)] + [("hot", ts(30), "id9", None)] * 2
    df = spark.createDataFrame(rows, "item string, t timestamp, id string, price double")
    order = [F.col("t"), F.col("id"), F.col("price").asc_nulls_first()]
    got = Counter((r["item"], r["t"], r["id"], r["price"], r["t_end"])
                  for r in scd2_intervals(df, "item", order, "t", "t_end").collect())
    want = Counter()
    for item in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == item), key=lambda r: (r[1], r[2], r[3] is not None, r[3] or 0))
        for i, r in enumerate(seq):
            want[(*r, seq[i + 1][1] if i + 1 < len(seq) else None)] += 1
    assert got == want
