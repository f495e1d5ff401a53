"""Operators on small corpora that the tests make up, odd rows included, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sentimap.llm import (contamination, hashing, imatch, language, licenses, mixing, near_duplicates, quality, queries,
                          secret_scan, sharding, toxicity)
from sentimap.llm.components import components

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard string"


def prose(seed: int, n: int, alphabet: str = "abcdefgh") -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(alphabet, k=draw.randint(2, 6))) for _ in range(n))


def table(spark, texts, sources=None):
    rows = [(i, t, None, (sources or ["a"])[i % len(sources or ["a"])], None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n ", "!!", "!!", "word", "two words", "é" * 5000, prose(1, 40_000), "\U0001f600 x"]


def test_word_hashes_follow_words_across_blocks(monkeypatch):
    hashing.words("tables are made for the usual block")
    monkeypatch.setattr(hashing, "BLOCK", 50)
    text = prose(3, 300) + " ÉCOLE école 12"
    got = hashing.words(text)
    assert [text[a:b] for a, b in zip(got.starts, got.ends)] == re.findall(r"\w+", text)
    by_hash = defaultdict(set)
    for h, w in zip(got.hashes, re.findall(r"\w+", text.lower())):
        by_hash[h].add(w)
    assert all(len(x) == 1 for x in by_hash.values()) and len(by_hash) == len(set(re.findall(r"\w+", text.lower())))


def test_languages_of_held_out_texts(spark):
    rows = [(prose(i, 30, a), name) for i in range(40) for name, a in (("aa", "abcde"), ("bb", "fghij"))] + [(None, "aa"), ("abc", None)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert all(model.decide(prose(1000 + i, 20, a))[0] == name for i in range(20) for name, a in (("aa", "abcde"), ("bb", "fghij")))
    got = [r[0]["lang"] for r in table(spark, ODD).select(language.identify(model, F.col("text"))).collect()]
    assert got[:5] == ["und"] * 5
    empty = language.fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert empty.decide("abc") == ("und", 0.0, 0.0)


def test_near_duplicates_equal_brute_force(spark):
    texts = list(ODD)
    for g in range(12):
        base = prose(100 + g, 80).split()
        texts.append(" ".join(base))
        for k in range(6):
            changed = list(base)
            for at in random.Random(g * 10 + k).sample(range(80), k // 2):
                changed[at] = "zz"
            texts += [" ".join(changed)] * (1 + k % 2)
    bags = [near_duplicates.bag(t) for t in texts]
    root = list(range(len(texts)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            if (texts[a] or "") == (texts[b] or "") or near_duplicates.similarity(bags[a], bags[b]) >= 0.8:
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    docs = table(spark, texts)
    got = {r["doc_id"]: r["class_id"] for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: find(i) for i in range(len(texts))}
    kept = near_duplicates.keep_one_per_class(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(got.values())
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_copies_that_only_their_original_connects(spark):
    """Every copy has two words changed, so it is near the original but not near other copies."""
    base = prose(77, 100).split()
    places = [(a, b) for a in range(4, 96) for b in range(a + 5, 96)]
    texts = []
    for n, (a, b) in enumerate(random.Random(1).sample(places, 500)):
        texts.append(" ".join(f"changed{n}" if at in (a, b) else w for at, w in enumerate(base)))
    flips = [n * 0x5851F42D4C957F2D & 511 for n in range(8)]
    original = max(range(500), key=lambda i: min(i ^ f for f in flips))
    texts.insert(original, " ".join(base))
    got = near_duplicates.near_duplicates(table(spark, texts)).select("class_id").distinct().collect()
    assert [r["class_id"] for r in got] == [0]


def test_outlines_never_understate_similarity():
    bags = [near_duplicates.bag(t) for t in (prose(1, 300), prose(1, 250), prose(2, 3000, "ab"), "a b c d e f " * 900, "a b c d e f " * 700)]
    low, above, total = zip(*map(near_duplicates.outline, bags))
    low = np.stack([np.frombuffer(x, np.uint8) for x in low])
    for n, own in enumerate(bags):
        bound = near_duplicates.most_similar((low[n], above[n], total[n]), low, np.array(above), np.array(total))
        assert all(b >= near_duplicates.similarity(own, other) for b, other in zip(bound, bags)) and bound[n] == 1


def test_signatures_estimate_weighted_similarity():
    a, b = near_duplicates.bag("a b c d e f g h " * 9), near_duplicates.bag("a b c d e f g h " * 5 + prose(5, 20))
    runs = []
    for n in range(30):
        x, y = near_duplicates.signatures([(np.sort(hashing.mix(k[0] + np.uint64(n))), k[1][np.argsort(hashing.mix(k[0] + np.uint64(n)))]) for k in (a, b)])
        runs.append((x == y).mean())
    assert abs(np.mean(runs) - near_duplicates.similarity(a, b)) < 0.03


def test_leaks_equal_brute_force(spark):
    items = [prose(500 + i, 9 + 3 * i) for i in range(12)] + ["too short", None]
    texts = list(ODD) + [prose(900 + i, 20 * i) + " " + items[i % 12].upper() + "; " + prose(950 + i, 300) for i in range(40)]
    texts += [items[5] + " x " + items[7], prose(7, 100)]

    def runs(text):
        w = re.findall(r"\w+", (text or "").lower())
        return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}

    want = {(d, i) for d, t in enumerate(texts) for i, item in enumerate(items)
            if runs(item) and len(runs(item) & runs(t)) >= 0.8 * len(runs(item))}
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = table(spark, texts)
    assert {(r["doc_id"], r["item_id"]) for r in contamination.contaminated(docs, bench).collect()} == want
    clean = contamination.without_leaks(docs, bench)
    assert clean.columns == docs.columns and clean.count() == len(texts) - len({d for d, _ in want})
    assert contamination.contaminated(docs, bench.limit(0)).count() == 0


def test_items_of_five_words_are_never_missed():
    items = [prose(i, 5) for i in range(400)]
    index = contamination.ItemIndex(list(range(400)), items)
    found = index.search([prose(1000 + i, 40) + " " + item + " " + prose(2000 + i, 40) for i, item in enumerate(items)], 0.8)
    assert [[x["item_id"] for x in f] for f in found] == [[i] for i in range(400)]


def test_toxicity_ranks_held_out_texts(spark):
    """The insults are made up for the test."""
    draw = random.Random(4)
    texts, labels = [], []
    for i in range(400):
        words = prose(i, 60, "abcd").split()
        if i % 4 == 0:
            for bad in ("zork", "blarg"):
                words.insert(draw.randrange(60), bad)
        texts.append(" ".join(words))
        labels.append((i, int(i % 4 == 0)))
    docs = table(spark, texts)
    model = toxicity.fit_toxicity(docs, spark.createDataFrame(labels[:300] + [(5000, 1), (301, None)], "doc_id long, toxic int"))
    scores = [model.score(t) for t in texts[300:]]
    assert min(scores[::4]) > max(s for i, s in enumerate(scores) if i % 4) and min(scores[::4]) > 0.3
    assert all(0 <= model.score(t) < 0.3 for t in ODD[:5])
    none = toxicity.fit_toxicity(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int"))
    assert 0 <= none.score("zork") <= 1


def test_insult_of_words_that_occurred_before():
    """The insult is made up for the test; only the pair of its words is toxic."""
    both = hashing.words("zork blarg").hashes
    model = toxicity.ToxicityModel(np.sort(both), np.full((3, 2), 0.5), np.ones(3), np.ones((3, 2)), toxicity._pair(both[:1], both[1:]),
                                   np.array([[50.0, 0], [0, 0]]), np.array([-3.0, 3, 0]))
    harmless = f"{prose(1, 500)} blarg {prose(2, 500)} zork {prose(3, 500)}"
    assert model.score(harmless) < 0.1 < 0.5 < model.score(f"{harmless} zork blarg")


def test_mix_reaches_targets(spark):
    texts = list(ODD[:7]) + [prose(i, 5 + i % 60) for i in range(500)]
    docs = table(spark, texts, ["b", "a", None, "b", "b", "b", "c"])
    rows = mixing.mix_sources(docs, queries.source_weights(docs)).collect()
    size = [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in texts]
    source = [r["source"] for r in docs.orderBy("doc_id").collect()]
    assert {r["doc_id"]: r["size"] for r in rows} == dict(enumerate(size))
    total = Counter()
    for s, n in zip(source, size):
        total[s] += n
    weight, open_, target, rest = {"a": 5, "b": 2, "c": 1, None: 5}, set(total), {}, sum(size)
    while full := [s for s in open_ if rest * weight[s] / sum(weight[x] for x in open_) > 3 * total[s]]:
        share = max(full, key=lambda s: weight[s] / total[s])
        target[share] = 3 * total[share]
        rest -= target[share]
        open_.remove(share)
    target |= {s: rest * weight[s] / sum(weight[x] for x in open_) for s in open_}
    taken = Counter()
    for r in rows:
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["taken"] <= 3 * r["size"] and r["target"] == pytest.approx(target[source[r["doc_id"]]])
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 5 for s in target)
    mixed = mixing.mixed_documents(docs, queries.source_weights(docs))
    assert mixed.columns == docs.columns and mixed.count() > 0
    assert mixing.mix_sources(docs.limit(0), queries.source_weights(docs)).count() == 0


def test_shards_hold_equal_bytes(spark):
    texts = list(ODD[:7]) + ["copy of one text " * 9] * 700 + [prose(i, 10 + i % 90) for i in range(1400)]
    docs = table(spark, texts)
    rows = sharding.sharded(docs, sharding.fit_shards(docs, 7)).collect()
    sums, slots = Counter(), defaultdict(list)
    for r in rows:
        assert r["size"] == len((texts[r["doc_id"]] or "").encode()) + 16
        sums[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    assert len(rows) == len(texts) and sorted(sums) == list(range(7))
    assert max(sums.values()) - min(sums.values()) <= 0.03 * sum(sums.values()) / 7 + 600
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.sharded(docs.limit(0), sharding.fit_shards(docs.limit(0), 7)).count() == 0


def test_copies_of_a_text_share_a_shard(spark):
    texts = [prose(i // 3 if i < 600 else i, 60) for i in range(3000)]
    rows = sharding.sharded(table(spark, texts), sharding.fit_shards(table(spark, texts), 16)).collect()
    shards = defaultdict(set)
    for r in rows:
        shards[texts[r["doc_id"]]].add(r["shard"])
    assert len(rows) == len(texts) and {len(s) for s in shards.values()} == {1}


def test_secrets_and_their_owners(spark):
    """The credentials are made up for the test."""
    live, shared = "Zk39fQ8xw02LmPq7Tt5r", "Ex4mpleEx4mpleKey01"
    texts = list(ODD[:5]) + [f'é API_KEY = "{live}"', f"here {live} again", "secret: token: abcdefgh", "AKIA" + "A1" * 8 + " " + "0af3" * 7]
    texts += [f"token={shared} {i}" for i in range(6)] + ["unknown value Qw12Qw34Qw56Qw78Zx"]
    docs = table(spark, texts, list("abcdefg"))
    got = {r["doc_id"]: r["spans"] for r in secret_scan.find_secrets(docs).collect()}
    named = {i: [(secret_scan.KINDS[s["kind"]], texts[i][s["start"]:s["end"]], s["live"]) for s in x] for i, x in got.items()}
    assert len(got) == len(texts) and all(named[i] == [] for i in (0, 1, 2, 3, 4, 7, len(texts) - 1))
    assert named[5] == [("assign", f'API_KEY = "{live}', True)] and named[6] == [("bare", live, True)]
    assert [x[0] for x in named[8]] == ["access", "hex"] and not any(s["live"] for s in got[9])


def test_licenses_cut_and_edited(spark):
    notice = licenses.NOTICES["MPL-2.0"][0]
    edited = notice.replace("Source Code Form", "source form")
    texts = list(ODD) + [prose(1, 50) + "\n" + notice + "\n" + prose(2, 50), edited, prose(3, 100)]
    rows = licenses.find_licenses(table(spark, texts)).collect()
    assert {(r["doc_id"], r["license"]) for r in rows} == {(10, "MPL-2.0"), (11, "MPL-2.0")}
    whole = next(r for r in rows if r["doc_id"] == 10)
    assert texts[10][whole["start"]:whole["end"]] == notice.rstrip(".") and whole["coverage"] == 1.0


def test_license_relatives_get_their_own_names():
    index = licenses.NoticeIndex(licenses.NOTICES)
    for name, notices in licenses.NOTICES.items():
        for notice in notices:
            text = prose(1, 60) + "\nCopyright 2020 A. Writer. " + notice + "\n" + prose(2, 60)
            (found,) = index.search(text, 0.7)
            assert found["license"] == name and found["coverage"] == 1.0
            assert hashing.words(text[found["start"]:found["end"]]).hashes.tolist() == hashing.words(notice).hashes.tolist()
    for other in ("Licensed under the Example License.", "Licensed under CC BY-ND 4.0.", "in connection with the software " * 500):
        assert index.search(other, 0.7) == []


def test_a_license_text_is_found_after_edits():
    """Every ninth word is changed, and the last fifth is cut off."""
    index = licenses.NoticeIndex(licenses.NOTICES)
    for name in ("MIT", "ISC", "BSD-3-Clause"):
        own = licenses.NOTICES[name][0].split()
        edited = " ".join("changed" if i % 9 == 8 else w for i, w in enumerate(own[:len(own) * 4 // 5]))
        assert [f["license"] for f in index.search(edited, 0.6)] == [name]


def test_fingerprints_survive_small_edits(spark):
    texts = [prose(i % 50, 100, "abc") + " " + prose(i, 60, "abc") for i in range(300)] + list(ODD)
    lexicon = imatch.fit_lexicon(table(spark, texts), least=0.005)
    edited = [t.replace(t.split()[3], "qq", 1) for t in texts[:300]]
    near = [imatch.likeness(imatch.fingerprint(a, lexicon), imatch.fingerprint(b, lexicon)) for a, b in zip(texts, edited)]
    far = [imatch.likeness(imatch.fingerprint(a, lexicon), imatch.fingerprint(b, lexicon)) for a, b in zip(texts[:49], texts[1:50])]
    assert np.mean(near) > 0.7 and np.mean(far) < 0.3
    assert imatch.fingerprint(None, lexicon) == imatch.fingerprint("", lexicon)


def test_quality_learns_from_heuristics(spark):
    good = [prose(i, 80) for i in range(150)]
    bad = [" | ".join([w.upper() + "!!!" for w in prose(i, 4).split()] * 20) for i in range(60)]
    model = quality.fit_quality(table(spark, good + bad + ODD))
    assert min(model.score(prose(5000 + i, 80)) for i in range(20)) > 0.5 > max(map(model.score, bad))
    assert quality.fit_quality(table(spark, [])).score("some text") == 0.5 and model.score(None) == 0.0


def test_pipeline_stages_keep_columns(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, docs = docs.columns, docs.unionByName(spark.createDataFrame([(None, None, None, None, None)], docs.schema))
    for name, stage in corpus_pipeline.STAGES:
        count, docs = docs.count(), stage(spark, docs, sf0001)
        assert docs.columns[:len(columns)] == columns and docs.count() > 0.5 * count, name


def test_held_out_rule_matches_crc(spark):
    import zlib
    rows = spark.range(100).select("id", queries.held_out(F.col("id")).alias("h")).collect()
    assert all(r["h"] == (zlib.crc32(str(r["id"]).encode()) % 4 == 2) for r in rows)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    star = [(7, i) for i in range(200, 230)] + [(5, 229), (5, 5)]
    got = components(spark.createDataFrame(chain + star, "a long, b long")).collect()
    assert {(r["id"], r["root"]) for r in got} == {(i, 100) for i in range(101, 141)} | {(i, 5) for i in [7, *range(200, 230)]}
    assert components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_a_small_source_meets_its_target_beside_a_large_one(spark, monkeypatch):
    monkeypatch.setattr(mixing, "_SLOTS", 64)
    rows = [(i, "w " * 500, "big") for i in range(200)] + [(1000, "w " * 300, "middle"), (1001, "w " * 50, "small"), (1002, None, "small")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, queries.source_weights(docs)).join(docs, "doc_id").collect()
    for name, target in (("middle", 900), ("small", 150)):
        assert sum(r.taken for r in got if r.source == name) == round(next(r.target for r in got if r.source == name)) == target
    assert sum(r.taken for r in got) == 200 * 500 + 350
    assert all(0 <= r.taken <= 3 * r.size for r in got)
    kept = mixing.mixed_documents(docs, queries.source_weights(docs))
    assert {r.source for r in kept.select("source").distinct().collect()} == {"big", "middle", "small"}


def test_documents_without_an_id_stay(spark):
    rows = [(None, prose(1, 50)), (None, prose(2, 50)), (None, prose(2, 50)), (None, prose(3, 50)), (7, prose(3, 50)), (None, None)]
    kept = near_duplicates.keep_one_per_class(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[4], rows[5]], key=str)


def test_copied_example_keys_are_not_live(spark):
    """All values are made up: one key that an owner copies into many texts, one that it has once."""
    copied, own = "ex4mpl3K3yC0p13d", "l1v3L00k1ngV4lu3"
    rows = [(i, f"text {i} token={copied}", "ann") for i in range(8)] + [(9, f"secret={own}", "ann")] + [(10 + i, f"secret={own}", "ann") for i in range(20)]
    found = secret_scan.find_secrets(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.spans[0].live for r in found} == {i: i >= 9 for i, *_ in rows}


def test_bare_values_overlap_no_other_span():
    """The value is made up for the test."""
    bare = "q1w2e3r4t5y6u7i8"
    found = secret_scan.candidates(f"{bare} password={bare} {bare} " + "0a" * 12 + f" {bare}")
    assert [s["kind"] for s in found] == [3, 0, 3, 2, 3]


def test_unknown_writing_gets_the_usual_language_if_asked(spark):
    rows = [(prose(i, 30), "aa") for i in range(9)] + [(prose(i, 30, "klmnop"), "bb") for i in range(4)]
    model = language.fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    docs = spark.createDataFrame([("Привет мир",), ("123 !",), (None,)], "text string")
    assert [r[0].lang for r in docs.select(language.identify(model, F.col("text"), guess=True)).collect()] == ["aa", "und", "und"]
    assert language.keep_known_languages(docs, model).count() == 0
