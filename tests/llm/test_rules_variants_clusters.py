"""Quality rules, spelling variants and vector clusters against plain Python, on
rows made up for the tests."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedforge.llm import centroid_clusters, quality_rules, spelling_variants

WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def prose(r, n):
    return " ".join(r.choice(["the", "of", "and", "to", "a", "river", "Stone", "night.", "walked", "über"]) for _ in range(n))


def made_up_texts():
    """Prose, repeated passages and lines, symbols, nulls, empty, short and very long texts."""
    r = random.Random(4)
    texts = [prose(r, r.randrange(60, 300)) for _ in range(40)]
    line = prose(r, 12)
    texts += [None, "", " \n\t", "one", "#*$%&|<>", "\n".join([line] * 3 + ["", " ", line + " "]), "la " * 400, "ab\r\ncd\x0bef\x1cgh " * 9]
    texts += [" ".join(w.upper() + "!!" for w in prose(r, 200).split()), " | ".join("%s#%d" % (w, i) for i, w in enumerate(prose(r, 200).split())), prose(r, 40_000)]
    return texts + texts[:2]


def base_counts(text):
    text = text or ""
    w = WORDS.findall(text)
    places = {}
    for i in range(len(w) - 7):
        places.setdefault(tuple(w[i : i + 8]), []).append(i)
    repeated = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORDS.search(x)]
    return len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_counting_rules(spark):
    rows = [(i, t, "en" if i % 5 else None, "clash", 3) for i, t in enumerate(made_up_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept string, _words int")
    found = quality_rules.judge(docs)
    assert found.columns[:4] == ["doc_id", "text", "lang", "_words"] and found.columns.count("kept") == 1
    for r in found.collect():
        base = base_counts(r.text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == base, r.doc_id
        assert r.base_failed == (base[0] < 20 or 100 * base[4] > 30 * base[0])
        assert not (r.base_failed and r.kept)


def test_equal_runs_of_words_alone_share_a_hash(spark):
    w = list("abcdefghijklmnopabcdefgh")
    found = spark.createDataFrame([(w,), (w[:7],), ([],)], "w array<string>").select(quality_rules.run_hashes(F.col("w"))).collect()
    assert [(len(r[0]), len(set(r[0]))) for r in found] == [(17, 16), (0, 0), (0, 0)] and found[0][0][0] == found[0][0][16]


def test_text_unlike_its_language_goes_and_prose_stays(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in quality_rules.judge(docs).collect()}
    assert all(kept[i] for i in range(40)) and not kept[48] and not kept[49] and kept[50]


def test_jensen_shannon_distance(spark):
    p, q = [3, 0, 5, 2], [1, 4, 0, 2]
    a, b = np.array(p) / 10, np.array(q) / 7
    entropy = lambda x: -sum(v * math.log2(v) for v in x if v)
    expected = math.sqrt(entropy((a + b) / 2) - (entropy(a) + entropy(b)) / 2)
    rows = spark.createDataFrame([(p, q), (p, p), (p, [0] * 4), (p, None)], "p array<long>, q array<long>")
    found = [r[0] for r in rows.select(quality_rules.distance(rows.p, rows.q)).collect()]
    assert found[0] == pytest.approx(expected) and found[1] == pytest.approx(0, abs=1e-7) and found[2:] == [None, None]


def test_quality_of_no_documents(spark):
    assert quality_rules.judge(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def one_letter_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected_variants(counts):
    known = {w: n for w, n in counts.items() if w is not None and len(w) >= 6 and n >= 5}
    near = {w: [x for x in known if one_letter_apart(w, x)] for w in known}
    form = {w: best for w, xs in near.items() if xs and known[best := min(xs, key=lambda x: (-known[x], x))] >= 5 * known[w]}
    out = set()
    for w, n in known.items():
        root = w
        while root in form:
            root = form[root]
        out.add((w, form.get(w), root, n, len(near[w]), known.get(form.get(w))))
    return out


@pytest.mark.parametrize("block", [4096, 16])
def test_spelling_variants(spark, monkeypatch, block):
    """Words of few letters, so that most are near others; with small blocks, every group is cut."""
    monkeypatch.setattr(spelling_variants, "BLOCK", block)
    r = random.Random(6)
    counts = Counter({None: 9, "": 9, "short": 90, "z" * 3000: 5, "z" * 2999: 30, "écartée": 6, "écarté": 40, "ecartée": 200})
    for _ in range(250):
        counts["".join(r.choice("ab") for _ in range(r.randrange(5, 10)))] = r.choice([4, 5, 6, 30, 31, 160, 900])
    words = spark.createDataFrame([(w, i) for w, n in counts.items() for i in range(n)], "word string, root int")
    assert {tuple(x) for x in spelling_variants.variants(words).collect()} == expected_variants(counts)


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "The CAFÉ, it's\x00x2y"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling_variants.letter_runs(docs).collect()] == ["the", "cafÉ", "it", "s", "x", "y"]
    assert spelling_variants.variants(spelling_variants.letter_runs(docs)).count() == 0


def expected_clusters(rows, k, rounds):
    points = np.array([[math.floor(256 * x) for x in v] for _, v in rows])
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"2:{rows[i][0]}".encode()).hexdigest(), points[i].tolist()))
    centres = points[order[:k]].copy()
    for step in range(rounds + 1):
        apart = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
        near = apart.argmin(axis=1)
        for c in set(near) if step < rounds else ():
            mine = points[near == c]
            centres[c] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    best = apart.min(axis=1)
    return Counter((i, int(c), int(d), int(best[near == c].sum()), int(best.sum()), tuple(centres[c].tolist())) for (i, _), c, d in zip(rows, near, best))


@pytest.mark.parametrize("k,rounds", [(1, 2), (2, 3), (7, 5), (500, 2)])
def test_clusters(spark, k, rounds):
    """Vectors on a coarse grid, so that distances tie and rows repeat."""
    r = random.Random(k)
    rows = [(i, [r.randrange(-3, 4) / 4 for _ in range(3)]) for i in range(300)] + [(7, [0.25, 0.5, 0.0])] * 3
    odd = [(400, None), (401, [1.0, None, 1.0]), (402, [1.0, math.nan, 1.0]), (403, [math.inf] * 3), (404, [1.0]), (None, [1.0] * 3), (405, [1e300] * 3)]
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string")
    found = centroid_clusters.clusters(vectors, k=k, rounds=rounds, width=3)
    assert Counter((*x[:5], tuple(x[5])) for x in found.collect()) == expected_clusters(rows, k, rounds)


def test_clusters_of_no_vectors(spark):
    assert centroid_clusters.clusters(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
