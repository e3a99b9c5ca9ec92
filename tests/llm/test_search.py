"""Ranked search against a plain scoring of every document."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from martlet.llm import search as ranked

DOCS = "doc_id long, text string, ids string, score string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def _terms(text):
    return TERM.findall((text or "").translate(SMALL))


def _brute_force(docs, items, most):
    counted = [(i, Counter(_terms(t))) for i, t in docs if i is not None and _terms(t)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    wanted = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(_terms(text))
    rows = set()
    for item, terms in wanted.items():
        scores = []
        for i, c in counted:
            length = 10 + 90 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * length))
                        for w in terms if c[w])
            scores.append((-score, i))
        rows |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:most], 1) if s < 0}
    return rows


@pytest.fixture(scope="module")
def made():
    """Made-up texts with frequent and rare words: null, empty, very long, many equal ones (ties) and a null id."""
    pick = random.Random(11)
    words = [f"w{i}" for i in range(400)] + ["ÑANDÚ", "ñandú", "Été-là", "x_y", "A1b2", "…", "雪"]
    weights = [1 / (i + 1) for i in range(len(words))]

    def text(size):
        return " ".join(pick.choices(words, weights, k=size))

    docs = [(i, text(pick.randint(1, 120))) for i in range(700)]
    docs += [(i, "w3 w5 snow") for i in range(700, 900)] + [(900, None), (901, ""), (902, "- !"), (903, text(30_000)), (None, "w3 w5 snow")]
    pick.shuffle(docs)
    items = [(i, text(pick.randint(1, 40))) for i in range(30)]
    items += [(30, None), (31, ""), (32, "unheard"), (33, "W3 snow, w5"), (33, "w399"), (None, "w7 w8")]
    return docs, items


@pytest.mark.parametrize(("entries", "most", "query_bytes"), [(1_000_000, 10, 32 << 20), (900, 3, 3000)])
def test_ranks_equal_brute_force(spark, tmp_path, monkeypatch, made, entries, most, query_bytes):
    docs, items = made
    monkeypatch.setattr(ranked, "QUERY_BYTES", query_bytes)
    table = spark.createDataFrame([(*r, "x", "y") for r in docs], DOCS).repartition(4)
    index = ranked.build_index(table, str(tmp_path / "index"), block_entries=entries)
    assert (index.blocks.count() > 10) == (entries < 1000)
    found = ranked.search(index, spark.createDataFrame(items, "item_id long, text string"), most)
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, _brute_force(docs, items, most)))


def test_a_tree_knows_the_greatest_impact_and_finds_a_single_entry():
    tree, impacts = ranked.grid_tree(np.array([0, 1, 2]), np.array([0, 1, 3]), np.array([7, 9, 4]), height=2)
    treap = ranked.Treap(tree, impacts, height=2, terms=3)
    assert treap.greatest[0] == 9
    assert treap.best(np.array([2]), np.array([1]), 2, [10, 11, 12, 13], []) == [(-4, 13)]


def test_empty_tables(spark, tmp_path):
    none = spark.createDataFrame([], DOCS)
    index = ranked.build_index(none, str(tmp_path / "index"))
    items = spark.createDataFrame([(1, "word")], "item_id long, text string")
    assert ranked.search(index, items).count() == 0
    assert ranked.search(index, items.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]


def test_terms_are_counted_as_they_are_indexed(spark, made):
    texts = [t for _, t in made[0]]
    sizes = [len(_terms(t)) for t in texts]
    table = spark.createDataFrame([(t,) for t in texts], "text string").repartition(3)
    assert ranked.count_terms(table) == (sum(n > 0 for n in sizes), sum(sizes))
    assert ranked.count_terms(table.limit(0)) == (0, 0)
