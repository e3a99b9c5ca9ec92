"""Corpus operators against plain Python on small made-up rows, odd ones included."""

import os
import pickle
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martlet.llm import (components, decontamination, extraction, near_duplicates, packing, quality, repeated_passages, sharding,
                         token_counts, url_rules)

DOCS = "doc_id long, text string, lang string, source string, n_words string, ids string"
WORDS = "the of and réseau über Thon, in. (a) 12 it's <|endoftext|> — ñ".split()


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: null, empty, blank, very long, repeated rows and a repeated id; two columns clash with results."""
    pick = random.Random(7)
    texts = [None, "", " \n\t ", "one", "  two   spaces \xa0 and\x1c separators ", " ".join(pick.choices(WORDS, k=9000))]
    texts += [" ".join(pick.choices(WORDS, k=pick.randint(1, 400))) for _ in range(60)]
    made = [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return [*made, made[10], made[10], (11, "another text under a known id", "en", None, None, None), (None, "no id", None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(3).cache()


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_counts_equal_the_library(docs, none, rows):
    library = Tokenizer.from_file(_tokenizer("byte_bpe_50k.json"))
    found = token_counts.with_token_counts(docs, _tokenizer("byte_bpe_50k.json"), name="N_words")
    assert [c.lower() for c in found.columns].count("n_words") == 1
    expected = Counter((r[0], len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in rows)
    assert Counter((r.doc_id, r.N_words) for r in found.collect()) == expected
    assert token_counts.with_token_counts(none, _tokenizer("byte_bpe_50k.json")).count() == 0


def test_counting_rejects_other_kinds_of_tokenizer(docs):
    with pytest.raises(ValueError):
        token_counts.with_token_counts(docs, _tokenizer("word_bpe_49k.json"))


def test_packed_pieces_give_back_every_document(docs, none, rows):
    library = Tokenizer.from_file(_tokenizer("word_bpe_49k.json"))
    pieces = packing.pack_documents(docs, _tokenizer("word_bpe_49k.json"), end_id=2, capacity=512, longest_piece=128).collect()
    sequences, total = defaultdict(list), 0
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        sequences[p.sequence_id].append((p.offset, p.length))
        total += p.length
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 512
    assert total > 0.9 * 512 * len(sequences)
    by_id = defaultdict(list)
    for p in pieces:
        by_id[p.doc_id].append((p.start, bytes(p.ids)))
    for doc_id in set(by_id) - {10, 11}:
        text = next(r[1] for r in rows if r[0] == doc_id)
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        assert b"".join(x for _, x in sorted(by_id[doc_id])) == ids
    assert Counter(start for start, _ in by_id[10])[0] == 3
    assert packing.pack_documents(none, _tokenizer("word_bpe_49k.json"), end_id=2).count() == 0


def test_differencing_is_near_equal_and_adds_windows_when_full():
    sizes = random.Random(3).choices(range(1, 101), k=400)
    window, fullest = packing.divide(sizes, 20)
    sums = np.bincount(window, weights=sizes, minlength=20)
    assert sums.max() == fullest and sums.max() - sums.min() <= 2
    assert len(set(packing.balanced_windows([60, 60, 60], 100))) == 3


def test_page_text_without_frame_and_shared_lines(spark):
    # Made-up pages: the first three say what their article is, the others share a template without saying so.
    page = "<html><title>t</title><nav><a>Menu {0}</a></nav><article><h1>Title&nbsp;{0}</h1><p>A &amp; b\n c<br>d<p>Same<aside>Ad</aside>" \
           "<div class='comments'>First!</div></article><footer>F</footer><script>var a='</p>';</script>"
    plain = "<div>Our shop</div><p>Story {0}</p><p>End {0}</p><div>Imprint</div>"
    rows = [(1, "http://a.com/1", page.format(1)), (2, "http://a.com/2", page.format(2)), (3, None, page.format(3)),
            (4, "http://b.com/x/1", plain.format(4)), (5, "http://b.com/x/2", plain.format(5)), (6, "http://c.com/", None),
            (7, "http://d.com/", "just text &lt;b&gt;"), (8, "http://d.com/~", "")]
    found = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[1] == "Title 1\nA & b c d\nSame"
    assert found[2] == "Title 2\nA & b c d\nSame"
    assert found[3] == "Title 3\nA & b c d\nSame"
    assert found[4] == "Story 4\nEnd 4" and found[5] == "Story 5\nEnd 5"
    assert found[6] == "" and found[7] == "just text <b>" and found[8] == ""
    empty = spark.createDataFrame([], "page_id int, url string, html string")
    assert extraction.extract_main_text(empty).count() == 0


def test_lines_that_neighbours_share_leave_an_article(spark, monkeypatch):
    """Made-up pages: the shop's note in each article is its template, the quoted paragraph is part of both stories."""
    page = "<article><h1>Title {0}</h1><div>Orders before noon arrive today</div><p>Story {0}<p>A quote</article><div>Tip {0}</div>"
    rows = [(i, f"http://a.com/{i}", page.format(i)) for i in range(6)] + [(6, "http://a.com/6", page.format(5)), (7, "http://a.com/6", page.format(5))]
    expected = {i: f"Title {min(i, 5)}\nStory {min(i, 5)}\nA quote" for i in range(8)}
    frame = spark.createDataFrame([(*r, "x", "y") for r in rows], "page_id int, url string, html string, text string, host string")
    assert {r.page_id: r.text for r in extraction.extract_main_text(frame).collect()} == expected
    lines = [{"line": x, "kind": k} for x, k in extraction.text_lines(page.format(1))]
    assert extraction.main_text(lines, [{"line": x, "kind": k} for x, k in extraction.text_lines(page.format(2))]) == expected[1]
    monkeypatch.setattr(extraction, "common_lines", lambda a, b: set())
    assert "Orders before noon" in extraction.main_text(lines, lines)


def test_very_long_and_repeated_pages(spark):
    """Made-up pages; one row is there twice."""
    long = "<div>Shop</div>" + "".join(f"<p>Line {i} &amp; more" for i in range(20_000))
    rows = [(1, "http://a.com/1", long), (2, "http://a.com/2", "<div>Shop</div><p>Short"), *[(3, "http://b.com/", "<div>Shop</div><p>Twice")] * 2,
            (4, "http://b.com/4", "<div>Shop</div><p>Other"), *[(5, "http://c.com/", "<p>Alone")] * 2]
    found = extraction.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == 7 and [texts[i] for i in (2, 3, 4, 5)] == ["Short", "Twice", "Other", "Alone"]
    assert texts[1] == "\n".join(f"Line {i} & more" for i in range(20_000))


def test_pages_of_large_hosts_meet_their_neighbour(spark):
    """Made-up pages of one host; each section of four pages has a line of its own that isn't part of the text."""
    rows = [(i, f"http://a.com/{i // 4:03}/{i % 4}", f"<p>Shop<p>Section {i // 4}<p>Story {i}") for i in range(400)]
    frame = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(5)
    whole, split = ({r.page_id: r.text for r in extraction.extract_main_text(frame, group_rows=n).collect()} for n in (1000, 20))
    assert whole == split and len(split) == 400
    assert all(split[i] == f"Story {i}" for i in range(400) if i % 4)


def test_names_of_pages_and_layouts_leave_the_article():
    """Made-up pages."""
    def main(html):
        return [line for line, kind in extraction.text_lines(html) if kind == extraction.MAIN_LINE]
    story = "<article class='post comment-open'><h1>Title</h1><p>Story</p><div class='share'>Share</div></article>"
    comments = "<div class='comments'>Comments<article class='comment'>First!</article></div>"
    assert main(story) == main(f"<body class='no-sidebar'>{story}</body>") == ["Title", "Story"]
    assert main(f"<div class='content-sidebar-wrap'>Home<main>{story}</main></div>") == ["Title", "Story"]
    assert main(f"<main>{story}{comments}</main>") == main(f"<div id='with-menu'>{story}{comments}</div>") == ["Title", "Story"]
    assert main(f"<aside>{story}</aside>") == []


def test_common_lines_are_a_longest_common_subsequence():
    pick = random.Random(5)
    for _ in range(300):
        a, b = ([pick.choice("abcd") for _ in range(pick.randint(0, 9))] for _ in range(2))
        longest = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                longest[i + 1][j + 1] = longest[i][j] + 1 if x == y else max(longest[i][j + 1], longest[i + 1][j])
        shared = sorted(extraction.common_lines(a, b))
        rest = iter(b)
        assert len(shared) == longest[-1][-1] and all(a[i] in rest for i in shared)


def _without_repeats(rows, segment, windows):
    """What ``remove_repeats`` is to return, one document after another."""
    seen, out = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda r: r[0]):
        parts, cut = segment(text or ""), set()
        for first, last, content in windows(parts):
            if content in seen:
                cut.update(range(first, last + 1))
            seen.add(content)
        out[doc_id] = None if text is None else "".join(x for i, x in enumerate(parts) if i not in cut)
    return out


@pytest.mark.parametrize("remove, segment, windows", [
    (repeated_passages.remove_repeated_lines, repeated_passages.lines, repeated_passages.line_windows),
    (repeated_passages.remove_repeated_sentences, repeated_passages.sentences, repeated_passages.sentence_windows)])
def test_repeated_passages_are_removed_after_their_first_place(spark, remove, segment, windows):
    pick = random.Random(2)
    lines = [f"{x} line with some more words, number {i}. And a second one!" for i, x in enumerate("abcdefgh")] + ["", "  "]
    rows = [(i, "\n".join(pick.choices(lines, k=pick.randint(0, 12)))) for i in range(80)] + [(80, None), (81, ""), (82, "a\r\nb\fc")]
    frame = spark.createDataFrame([(*r, "x", "y") for r in [*rows, rows[5]]], "doc_id int, text string, N_removed string, window string")
    found = remove(frame)
    assert found.columns == ["doc_id", "text", "window", "n_segments", "n_removed"]
    got = found.collect()
    assert len(got) == len(rows) + 1
    assert {r.doc_id: r.text for r in got} == _without_repeats(rows, segment, windows)
    assert any(r.n_removed for r in got) and not next(r for r in got if r.doc_id == 0).n_removed == 12
    assert remove(frame.limit(0)).count() == 0


def test_copies_that_end_in_short_sentences_are_removed_to_their_end(spark):
    """Made-up words; the copies stand alone and before other text, and their last sentences have few words."""
    pick = random.Random(9)

    def sentence(n):
        return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n)) + ". "
    passage = "".join(map(sentence, (12, 9, 15, 18, 3, 2, 4)))
    after = sentence(14) + sentence(17)
    rows = [(0, passage), (1, passage), (2, passage + after), (3, sentence(19) + passage)]
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {0: passage, 1: "", 2: after, 3: rows[3][1].removesuffix(passage)}


def test_copies_in_scripts_without_blanks_are_removed(spark):
    """Made-up Chinese and Thai characters, the latter without any punctuation."""
    pick = random.Random(11)

    def text(characters, n):
        return "".join(pick.choices(characters, k=n))
    han, thai = "".join(map(chr, range(0x4e00, 0x4f00))), "กขคงจฉชซญดตถทนบปผพฟมยรลวสหอ" + "ะาเแโ"
    article = "。".join(text(han, n) for n in (14, 22, 9, 18, 5)) + "。"
    phrase = text(thai, 300)
    rows = [(0, article), (1, article), (2, text(han, 30) + "！" + article), (3, phrase), (4, phrase), (5, "谢谢。再见。"), (6, "谢谢。再见。")]
    assert all("".join(repeated_passages.sentences(t)) == t for _, t in rows)
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert got == {**dict(rows), 1: "", 2: rows[2][1].removesuffix(article), 4: ""}


def test_other_scripts_in_a_text_do_not_change_how_the_rest_is_cut():
    """Made-up words. Texts without Chinese and its marks are cut by a quicker way that must give the same."""
    words = [f"{w}{i}" for i in range(40) for w in ("plain", "größe", "à")]
    texts = [" ".join(words), "\t".join(words), "Ein Satz, „zitiert“; noch einer. " * 3, "x" * 50 + " \n\n " + " ".join(words[:16])]
    for text in texts:
        cut = repeated_passages.sentences(text + ".\n")
        assert repeated_passages.sentences(text + ".\n中文。") == [*cut, "中文。"]


def test_passages_within_long_sentences_are_removed(spark):
    """Made-up words; the passage has no full stop and stands in the middle of other sentences."""
    pick = random.Random(4)

    def words(n):
        return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))
    passage = words(70)
    rows = [(i, f"{words(30)} {passage} {words(30)}") for i in range(12)] + [(12, words(200)), (13, words(9) + ", " + words(50))]
    assert all("".join(repeated_passages.sentences(t)) == t for _, t in rows)
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_sentences(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert all(got[i].text == rows[i][1] for i in (0, 12, 13))
    assert all(60 <= len(got[i].text.split()) < 100 for i in range(1, 12))


def test_passages_are_cut_alike_wherever_they_start(spark):
    """Made-up words: a short passage stands alone and after other words of its first sentence."""
    pick = random.Random(12)

    def words(n):
        return " ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(n))
    passage = f"{words(6)}, {words(5)}, {words(7)}; {words(7)}."
    before = words(8)
    cut = repeated_passages.sentences
    assert cut(before + " " + passage)[1:] == cut(passage)[1:]
    unmarked = words(200)
    assert cut(before + " " + unmarked)[-10:] == cut(unmarked)[-10:]
    frame = spark.createDataFrame([(0, passage), (1, f"{before} {passage}")], "doc_id int, text string")
    got = {r.doc_id: r.text for r in repeated_passages.remove_repeated_sentences(frame).collect()}
    assert got == {0: passage, 1: " ".join(f"{before} {passage}".split()[:14]) + " "}


def test_short_runs_are_removed_without_a_minimum(spark):
    """Made-up texts."""
    rows = [(0, "Good day. Who is there? Nobody."), (1, "Hello! Good day. Who is there? It rains."), (2, "It rains.")]
    frame = spark.createDataFrame(rows, "doc_id int, text string")
    kept, cut = ({r.doc_id: r.text for r in repeated_passages.remove_repeated_sentences(frame, least_words=n).collect()} for n in (16, 0))
    assert kept == dict(rows) and cut == {**dict(rows), 1: "Hello! It rains."}


def test_shards_are_balanced_gapless_and_keep_equal_texts_together(docs, none, rows):
    placed = sharding.shard_documents(docs, shards=4, bundles=64).collect()
    assert len(placed) == len(rows)
    slots, shard_of = defaultdict(list), {}
    for r in placed:
        slots[r.shard].append(r.slot)
        assert shard_of.setdefault(r.text_crc32, r.shard) == r.shard
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    assert {(r.size, r.text_crc32) for r in placed} == {(len((r[1] or "").encode()) + 1, zlib.crc32((r[1] or "").encode())) for r in rows}
    assert sharding.shard_documents(none).count() == 0


def test_best_fit_fills_the_tightest_bin_and_sets_oversized_groups_apart():
    assert sharding.fit([6, 5, 4, 3], [0, 1, 2, 3], 2, 9) == [0, 1, 1, 0]
    assert sharding.fit([6, 5, 4, 4], [0, 1, 2, 3], 2, 9) is None
    sizes = random.Random(1).choices(range(1, 51), k=500)
    filled = np.bincount(sharding.balanced_shards(sizes, 8), weights=sizes, minlength=8)
    assert filled.max() - filled.min() <= 0.02 * filled.max()
    filled = np.bincount(sharding.balanced_shards([1000, *[10] * 30], 4), weights=[1000, *[10] * 30], minlength=4)
    assert sorted(filled) == [100, 100, 100, 1000]


def test_longest_rule_judges_hosts_below_and_path_beginnings(spark):
    rules = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "bad.example.net", ""), ("allow", "org", "/fr/")]
    expected = {
        "http://A.Example.NET/en/1?x": ("a.example.net", "/en/1", "example.net/en/", "allow"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://x.bad.example.net": ("x.bad.example.net", "", "bad.example.net", "block"),
        "http://notexample.org#/fr/": ("notexample.org", "", None, "allow"),
        "https://net/": ("net", "/", "net/", "block"), "https://planet/": ("planet", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"), "": ("", "", None, "allow"), None: ("", "", None, "allow"),
        "x://" + "a." * 3000 + "net/" + "b" * 9000: ("a." * 3000 + "net", "/" + "b" * 9000, "net/", "block")}
    frame = spark.createDataFrame([(u, "old") for u in expected], "url string, Path string")
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_rules.judge_urls(frame, rules).collect()} == expected
    assert url_rules.judge_urls(frame.limit(0), rules).count() == 0
    with pytest.raises(ValueError):
        url_rules.judge_urls(frame, [("block", "a", "/"), ("allow", "a", "/")])


def _plain(pick, junk=False):
    """A made-up text of 60 different words, or one full of symbols."""
    words = [f"{pick.choice('abcdefgh')}{'word'[:pick.randint(1, 4)]}{i}" for i in range(60)]
    return " ".join(x + "#$%" for x in words) if junk else " ".join(words)


def test_junk_of_nearly_half_a_source_is_found(spark):
    pick = random.Random(4)
    rows = [(i, _plain(pick, junk=i % 5 < 2), "en", "s") for i in range(300)]
    judged = quality.judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string"))
    assert {r.doc_id for r in judged.collect() if not r.kept} == {i for i in range(300) if i % 5 < 2}


def test_quality_limits_do_not_jump_with_the_size_of_a_source(spark):
    """Longer words are normal in one source: its limits move little with every document that joins it."""
    pick = random.Random(5)
    common = [(_plain(pick), "en", "common") for _ in range(400)]
    own = [(_plain(pick).replace("w", "wwwwwwww"), "en", "own") for _ in range(201)]
    middles = []
    for n in (10, 49, 50, 51, 199, 200, 201):
        docs = spark.createDataFrame(common + own[:n], "text string, lang string, source string")
        limits = quality.learn_limits(quality.with_measures(docs), "lang", "source")
        middles.append(limits.where("source = 'own'").first().word_length.middle)
    assert middles == sorted(middles) and middles[-1] - middles[0] > 1
    assert all(b - a < 0.1 for a, b in ((middles[1], middles[2]), (middles[2], middles[3]), (middles[4], middles[5]), (middles[5], middles[6])))


def test_quality_limits_follow_each_source(spark, none):
    pick = random.Random(4)
    def text(symbol, n=60):
        return " ".join(pick.choice("abcdefgh") * pick.randint(3, 6) + str(i) + symbol for i in range(n))
    # Made-up sources: one writes tables, so its bars are normal there and odd elsewhere.
    rows = [(i, text(""), "en", "news") for i in range(300)] + [(1000 + i, text("|"), "en", "tables") for i in range(300)]
    rows += [(2000, text("|"), "en", "news"), (2001, text("", 5), "en", "news"), (2002, "same words " * 30, "en", "news"), (2003, None, None, None)]
    judged = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")).collect()}
    assert len(judged) == len(rows)
    assert all(judged[i].kept and judged[1000 + i].kept for i in range(300))
    assert not judged[2000].kept and not judged[2000].base_failed
    assert judged[2001].base_failed and judged[2002].base_failed and judged[2002].n_repeat_words == 60 and judged[2003].n_words == 0
    assert quality.judge_quality(none).count() == 0


def test_measures_count_words_symbols_and_repeats():
    assert quality.measure("a b\n\na b\n \n<c>|\xa0d") == (5, 10, 3, 1, 0, 3)
    assert quality.repeated_words(b"a b c d e f a b c d e".split()) == 10
    assert quality.repeated_words(b"a a a a a a".split()) == 6


def test_groups_equal_a_comparison_of_all_fingerprints(spark, docs, none, rows):
    pick = random.Random(9)
    base = [pick.getrandbits(64) for _ in range(40)]
    prints = {0, *base} | {b ^ sum(1 << i for i in pick.sample(range(64), pick.randint(1, 5))) for b in base for _ in range(12)}
    signed = [near_duplicates._signed(x) for x in prints]
    frame = spark.createDataFrame([(x,) for x in signed], "fingerprint long")
    parent = {x: x for x in signed}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a in signed:
        for b in signed:
            if ((a ^ b) & (1 << 64) - 1).bit_count() <= 4:
                x, y = top(a), top(b)
                parent[max(x, y)] = min(x, y)
    for blocks in (1, 2):
        found = {r.node: r.root for r in components.connected_components(near_duplicates.fingerprint_links(frame, 4, blocks)).collect()}
        assert {x: found.get(x, x) for x in signed} == {x: top(x) for x in signed}
    groups = near_duplicates.near_duplicate_groups(docs).collect()
    assert len(groups) == len(rows)
    by_id = {r.doc_id: r for r in groups if r.doc_id != 11}
    assert by_id[0].fingerprint == by_id[1].fingerprint == by_id[2].fingerprint == 0 and by_id[2].component_id == 0
    assert near_duplicates.near_duplicate_groups(none).count() == 0


def test_one_document_stands_for_each_group(spark):
    """Made-up words; two groups share an id, two have none, one row is repeated."""
    pick = random.Random(5)
    a, b, c, d = (" ".join("".join(pick.choices("abcdefghij", k=6)) for _ in range(90)) for _ in range(4))
    rows = [(1, a, "x"), (2, a, "y"), (1, b, "x"), (1, b, "x"), (3, b, "x"), (None, c, None), (None, d, None), (None, a, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    first = near_duplicates.first_of_each_group(frame)
    assert first.columns == frame.columns
    assert Counter(map(tuple, first.collect())) == Counter([(1, a, "x"), (1, b, "x"), (None, c, None), (None, d, None)])


def test_component_of_a_long_chain(spark):
    order = random.Random(1).sample(range(200), 200)
    edges = spark.createDataFrame([*zip(order, order[1:]), (500, 501), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(1, 200)}, 501: 500}


def test_passages_of_items_are_found_whole(spark, docs, none, monkeypatch):
    pick = random.Random(6)
    words = [f"w{i}" for i in range(12)]
    items = [(1, " ".join(pick.choices(words, k=30))), (2, "W1, w2 w3"), (10, " ".join(pick.choices(words, k=14))), (3, None), (4, "…!"), (5, "W1 w2-w3")]
    texts = [" ".join(pick.choices(words, k=50)) for _ in range(30)] + [items[0][1][9:], "x " + items[2][1].upper() + " y", None, ""]
    bench = spark.createDataFrame(items, "item_id int, text string")
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    runs = defaultdict(set)
    for item, text in items:
        w = decontamination.words_of((text or "").encode())
        for i in range(len(w) - min(10, len(w)) + 1 if w else 0):
            runs[tuple(w[i:i + 10])].add(str(item))
    expected = {}
    for doc_id, text in enumerate(texts):
        w, hit, found = decontamination.words_of((text or "").encode()), set(), set()
        for run, own in runs.items():
            for i in range(len(w) - len(run) + 1):
                if tuple(w[i:i + len(run)]) == run:
                    hit.update(range(i, i + len(run)))
                    found |= own
        expected[doc_id] = (len(w), len(hit), sorted(found), bool(hit))
    for slice_bytes in (1 << 20, 20):  # in one pass and in several
        monkeypatch.setattr(decontamination, "SLICE_BYTES", slice_bytes)
        got = decontamination.mark_contamination(frame, bench).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.items, r.contaminated) for r in got} == expected
    assert decontamination.mark_contamination(none, bench).count() == 0
    assert not decontamination.mark_contamination(frame, bench.limit(0)).filter("contaminated").count()


def test_runs_with_one_hash_are_told_apart(spark, monkeypatch):
    """Made-up words; with a hash that is the same for all runs, only the comparison of words tells them apart."""
    monkeypatch.setattr(decontamination, "_hash", lambda run: 7)
    items = [[f"{x}{i}".encode() for i in range(10)] for x in "ab"]
    runs = [b" ".join(x) for x in items]
    pairs = np.array([[decontamination._pair(x, end, 2) for end in range(2, 11)] for x in items], "<u4")
    search = decontamination.RunSearch(10, pa.array(runs, pa.binary()), np.full(2, 7, np.uint64), pairs, pa.array(["a", "b"]))
    near = [*items[0][:4], b"other", *items[0][5:]]
    assert list(search.find([b"x", *items[1], *near, *items[0]])) == [(1, {"b"}), (21, {"a"})]


def test_hits_keep_columns_repeated_rows_and_long_texts(spark):
    """Made-up words; an item stands at the end of a very long text."""
    item = " ".join(f"w{i}" for i in range(12))
    rows = [(1, "x " * 200_000 + item, "mine"), (2, item, None), (2, item, None)]
    frame = spark.createDataFrame(rows, "doc_id int, text string, hit_words string")
    found = decontamination.mark_contamination(frame, spark.createDataFrame([(9, item)], "item_id int, text string")).collect()
    assert Counter((r.doc_id, r.hit_words, r.n_words, r.n_hit) for r in found) == Counter({(1, "mine", 200_012, 12): 1, (2, None, 12, 12): 2})


def test_tables_of_a_large_benchmark_stay_small(spark):
    """Made-up words; a table may take no more than its portion is planned with."""
    pick = random.Random(10)
    texts = [" ".join(f"w{pick.randint(0, 5000)}" for _ in range(1000)) for _ in range(20)]
    runs = decontamination.item_runs(spark.createDataFrame([(str(i), t) for i, t in enumerate(texts)], "id string, text string"), 10)
    search, = decontamination.searches(runs.toArrow())
    assert len(pickle.dumps(search)) < decontamination.table_bytes(runs) + 2 * runs.count()
    words = decontamination.words_of(texts[7].encode())
    assert list(search.find(words)) == [(i, {"7"}) for i in range(991)]


def test_pipeline_keeps_one_clean_copy(spark, tmp_path):
    import corpus_pipeline
    pick = random.Random(8)
    def text(n):
        return " ".join("".join(pick.choices("abcdefghij", k=5)) for _ in range(n))
    clean = [text(80) for _ in range(30)]
    leak = text(30)
    rows = [(i, t, "en", "s", len(t or "")) for i, t in enumerate([*clean, clean[3], clean[3] + " end", text(40) + " " + leak, "too short", None])]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(range(30))
    assert packed.agg(F.max(F.col("offset") + F.col("length"))).first()[0] <= 4096
