"""Text cleaning, tokens and n-grams: golden cases, whole tables and random text."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sentimap.functions import text as T
from sentimap.operators import corpus
from sentimap.sources import tables

from . import text_rules

# (input, tokens, bigrams, trigrams), lists space-separated.
GOLDEN = [
    ("We can't win, sir. They won it!", "we can't win , sir . they won it !",
     "we_can't can't_win they_won won_it", "we_can't_win they_won_it"),
    ("See HTTPS://a.org/x lost\nNext line", "see next line", "see_next next_line",
     "see_next_line"),
    ("ahttp://x\nb", "ab", "", ""),
    ("go http://x\rlost\nhome", "go home", "go_home", ""),
    ("mother-in-law", "mother-in law", "mother-in_law", ""),
    ("1,000,000", "1,000 , 000", "", ""),
    ("hello,world", "hello,world", "", ""),
    ("wait ...what", "wait what", "wait_what", ""),
    ("wait... what", "wait . . . what", "", ""),
    ("good - bad (ugly)", "good bad ugly", "good_bad bad_ugly", "good_bad_ugly"),
    ("&gt; quoted /s", "gt ; quoted s", "quoted_s", ""),
    ("Café\tÉTÉ", "café été", "café_été", ""),
    ("a\\b", "a b", "a_b", ""),
    ("snake_case x", "snake_case x", "snake_case_x", ""),
    ("x _ y", "x _ y", "", ""),
    ("?!", "? !", "", ""),
    ("", "", "", ""),
    ("a_ b", "a_ b", "a__b", ""),
    (None, "", "", ""),
]


def _split(s: str) -> list[str]:
    return s.split(" ") if s else []


def _forms(spark, bodies):
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    out = corpus.clean_corpus(df, keep_tokens=True).withColumn(
        "cleaned", T.clean_text(F.col("body")))
    return {r["i"]: r for r in out.collect()}


def test_golden_cases(spark):
    rows = _forms(spark, [g[0] for g in GOLDEN])
    for i, (_, toks, bi, tri) in enumerate(GOLDEN):
        r = rows[i]
        assert r["tokens"] == _split(toks), GOLDEN[i][0]
        assert r["bigrams"] == _split(bi), GOLDEN[i][0]
        assert r["trigrams"] == _split(tri), GOLDEN[i][0]
        assert r["parsed"] == toks
        assert r["unigrams"] == [t for t in _split(toks) if t not in text_rules.BREAKERS]


def test_null_and_empty_bodies(spark):
    rows = _forms(spark, [None, ""])
    assert rows[0]["cleaned"] is None and rows[1]["cleaned"] == ""
    for r in rows.values():
        assert r["parsed"] == "" and r["unigrams"] == [] and r["bigrams"] == []


def _compare_with_rules(rows):
    for r in rows:
        toks = text_rules.tokens(r["body"])
        assert r["cleaned"] == text_rules.clean(r["body"]), r["body"]
        assert r["tokens"] == toks, r["body"]
        assert r["unigrams"] == text_rules.unigrams(toks)
        assert r["bigrams"] == text_rules.ngrams(toks, 2)
        assert r["trigrams"] == text_rules.ngrams(toks, 3)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_whole_table_matches_rules(spark, request, folder):
    path = request.getfixturevalue(folder)
    comments = tables.comments(spark, path).select("body")
    out = corpus.clean_corpus(comments, keep_tokens=True).withColumn(
        "cleaned", T.clean_text(F.col("body")))
    _compare_with_rules(out.collect())


ALPHABET = list("abcXYZ019 _-'.,!?:;/\\&\t\n\r") + ["http://", "HTTPS://", "é", "²", "½",
                                                   " ", "ß", "Ж", "中", "😀", "&gt;", "/s"]


def test_random_text_matches_rules(spark):
    rng = random.Random(7)
    bodies = ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 40)))
              for _ in range(3000)]
    out = corpus.clean_corpus(
        spark.createDataFrame([(b,) for b in bodies], "body string"), keep_tokens=True
    ).withColumn("cleaned", T.clean_text(F.col("body")))
    _compare_with_rules(out.collect())


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(st.sampled_from(ALPHABET), max_size=30).map("".join), min_size=1,
                max_size=40))
def test_gram_laws(spark, bodies):
    out = corpus.clean_corpus(
        spark.createDataFrame([(b,) for b in bodies], "body string"), keep_tokens=True
    ).collect()
    for r in out:
        toks = r["tokens"]
        for g in r["bigrams"] + r["trigrams"]:
            assert not any(part in text_rules.MARKS for part in g.split("_") if part)
        # A clause of k gram-forming tokens gives max(k - n + 1, 0) n-grams.
        clauses, run = [], 0
        for t in toks:
            if t in text_rules.BREAKERS:
                clauses.append(run)
                run = 0
            else:
                run += 1
        clauses.append(run)
        assert len(r["bigrams"]) == sum(max(k - 1, 0) for k in clauses)
        assert len(r["trigrams"]) == sum(max(k - 2, 0) for k in clauses)
        assert r["parsed"] == r["parsed"].strip() and "  " not in r["parsed"]


def test_ascii_case_never_matters(spark, sf001):
    comments = tables.comments(spark, sf001).filter(F.col("body").rlike("^[\\x00-\\x7f]*$"))
    upper = comments.withColumn("body", F.upper("body"))
    a = corpus.clean_corpus(comments).select("id", "retrieved_on", "parsed", "unigrams",
                                             "bigrams", "trigrams")
    b = corpus.clean_corpus(upper).select("id", "retrieved_on", "parsed", "unigrams",
                                          "bigrams", "trigrams")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_bag_is_unigrams_then_bigrams_then_trigrams(spark):
    df = spark.createDataFrame([("The cat sat. On a_b mat",)], "body string")
    bag = corpus.bag_of_grams(df).first()["grams"]
    assert bag == text_rules.bag("The cat sat. On a_b mat")
    assert bag[:3] == ["the", "cat", "sat"]


def test_one_search_gives_the_tokens_of_the_cleaned_text(spark):
    draw = random.Random(5)
    bodies = ["".join(draw.choices("ab1é_ .,-'/\\\n\t\r😀", k=draw.randrange(14))) for _ in range(5000)]
    df = spark.createDataFrame([(b,) for b in [*bodies, None]], "body string")
    in_steps = T.tokenize(T.clean_text(F.col("body")))
    tokens = corpus.with_tokens(df)
    assert tokens.filter(F.col("tokens") != in_steps).select("body").collect() == []
    plan = tokens._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") == 1  # for URLs; word-opening punctuation needs no pass of its own
