"""Language identification: held-out accuracy on made-up languages, and odd texts."""

import random

import pytest

from martlet.llm.languages import identify_languages, learn_languages

DOCS = "id long, text string, lang string, Score string"
SYLLABLES = {"xa": "the ing tion er on re st nd ou ea".split(), "xb": "der sch ein ung keit ver ß ü be ich".split(),
             "xc": "que ció ñ os ar la mente rr ll ez".split()}


def _text(pick, lang, words):
    """Invented words made of a language's own syllables."""
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randint(1, 3))) for _ in range(words)).capitalize() + "."


@pytest.fixture(scope="module")
def learnt(spark):
    pick = random.Random(5)
    rows = [(i, _text(pick, lang, pick.randint(20, 300)), lang, None) for i in range(90) for lang in SYLLABLES]
    copies = [(1, rows[0][1], "xa", None)] * 200
    odd = [(2, None, "xa", None), (3, "", "xb", None), (4, "no label", None, None)]
    return learn_languages(spark.createDataFrame(rows + copies + odd, DOCS).repartition(4), dictionary_bytes=8000)


def test_held_out_texts(spark, learnt):
    pick = random.Random(6)
    rows = [(i, _text(pick, lang, size), lang, "x") for i, size in enumerate([8, 30, 100, 20_000]) for lang in SYLLABLES for _ in range(5)]
    found = identify_languages(spark.createDataFrame(rows, DOCS), learnt)
    assert [c.lower() for c in found.columns].count("score") == 1
    answers = found.collect()
    assert sum(r.lang == r.lang_pred for r in answers) >= 0.95 * len(rows)
    assert all(0 <= r.score <= 1 for r in answers)


def test_odd_texts(spark, learnt):
    rows = [(i, t, None, None) for i, t in enumerate([None, "", " \n", "12 + 3½ ☂", "e", "e", "Ω"])]
    found = [tuple(r) for r in identify_languages(spark.createDataFrame(rows, DOCS), learnt).orderBy("id").select("lang_pred", "score", "rejected").collect()]
    assert found[:4] == [("und", 0.0, True)] * 4
    assert found[4] == found[5] and found[4][0] in SYLLABLES and found[6][0] in SYLLABLES
    assert found[6][2], "a letter that no dictionary has is too close to call"


def test_parts_of_a_long_text_count_alike(spark, learnt):
    pick = random.Random(8)
    mixed = _text(pick, "xa", 2000) + _text(pick, "xb", 6000)
    row = identify_languages(spark.createDataFrame([(1, mixed, None, None)], DOCS), learnt).first()
    assert row.lang_pred == "xb"


def test_a_dictionary_holds_each_piece_once_and_is_bounded(learnt):
    assert list(learnt.dictionaries)[0] == "xa" and set(learnt.dictionaries) == set(SYLLABLES)
    assert all(0 < len(x) <= 8000 for x in learnt.dictionaries.values())


def test_nothing_to_learn_from(spark):
    none = spark.createDataFrame([], DOCS)
    learnt = learn_languages(none)
    assert identify_languages(none, learnt).count() == 0
    one = spark.createDataFrame([(1, "some text", None, None)], DOCS)
    assert identify_languages(one, learnt).first().lang_pred == "und"
