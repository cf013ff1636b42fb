"""Text operators against brute force, on rows made up for the tests."""

import os
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from feedforge.llm import decontamination, flat, line_dedup, mixing, ngram_join, substring_dedup, suffix_array_dedup, suffix_tree_lm, token_counts, toxicity, vector_search
from feedforge.session import ensure_checkpoint_dir

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, source string, id string, kept int, size string"


def passages(seed=1):
    """Texts that share passages, with nulls, empty and repeated rows and a long one."""
    r = random.Random(seed)
    pool = [" ".join(r.choice(["the", "of", "été", "Haus", "ab", "x1"]) + str(r.randrange(40)) for _ in range(25)) for _ in range(12)]
    texts = ["\n".join(r.sample(pool, r.randrange(1, 4))) for _ in range(40)]
    texts += [None, "", "  \n\t ", "one", "one two three", "ONE two three", texts[0], texts[1].upper(), " ".join(pool * 40), "a" * 500]
    texts.append(texts[2].replace("the", "tha", 1))
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", 5, "y") for i, t in enumerate(texts)]
    return rows + [rows[3]]


@pytest.fixture(scope="module")
def rows():
    return passages()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def result(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def removed(rows, units, width, joined):
    """Kept units and removed count of each row, by trying every window."""
    first = {}
    for r in rows:
        u = units(r[1])
        for i in range(len(u) - width + 1):
            k = tuple(u[i : i + width])
            first[k] = min(first.get(k, (1 << 62, 0)), (r[0], i))
    out = Counter()
    for r in rows:
        u = units(r[1])
        gone = [False] * len(u)
        for i in range(len(u) - width + 1):
            f = first[tuple(u[i : i + width])]
            if f[0] < r[0] or joined is bytes and f < (r[0], i):
                gone[i : i + width] = [True] * width
        out[r[0], joined(x for x, g in zip(u, gone) if not g), sum(gone)] += 1
    return out


def test_first_texts_of_a_process_may_be_empty(monkeypatch):
    monkeypatch.setattr(flat, "_powers", {})
    words = flat.Words(pa.array([None, ""]))
    assert len(words.hashes()) == 0 and len(words.windows(words.hashes(), 13)[0]) == 0


def test_repeated_passages(docs, rows):
    found = result(substring_dedup.remove_repeated_passages(docs), "doc_id", "kept", "n_removed")
    assert found == removed(rows, lambda t: WORDS.findall(t or ""), 13, " ".join)


def test_repeated_bytes(docs, rows):
    found = Counter((r.doc_id, bytes(r.kept), r.n_removed) for r in suffix_array_dedup.remove_repeated_bytes(docs).collect())
    assert found == removed(rows, lambda t: (t or "").encode(), 100, bytes)


def test_interleave_merge_finds_every_repeated_string():
    r = random.Random(3)
    for _ in range(50):
        pieces = [bytes(r.choice(b"ab") for _ in range(r.randrange(8, 30))) for _ in range(6)]
        places, number = suffix_array_dedup.repeated_intervals([pieces[:2], pieces[2:]], 6)
        flat = b"\0".join(pieces) + b"\0"
        strings = Counter(flat[i : i + 6] for i in range(len(flat) - 5) if 0 not in flat[i : i + 6])
        assert Counter(flat[p : p + 6] for p in places) == {k: v for k, v in strings.items() if v > 1}


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j - 1] + (x != y), last[j] + 1, row[-1] + 1))
    return row[-1]


def test_merge_leaves_out_what_no_longer_repeats():
    """Made-up noise repeats no string of over a few bytes, so however long the strings asked for, the rounds after cost nothing."""
    noise = [random.Random(i).randbytes(50_000).replace(b"\xff", b"a") for i in range(4)]
    begin = time.process_time()
    places, _ = suffix_array_dedup.repeated_intervals([noise[:2], [*noise[2:], noise[0][:3001]]], 3000)
    assert sorted(places.tolist()) == [0, 1, 200_004, 200_005]
    assert time.process_time() - begin < 10


def test_banded_edit_distance():
    r = random.Random(5)
    for _ in range(3000):
        a, b = (bytes(r.choice(b"abc") for _ in range(r.randrange(9))) for _ in range(2))
        assert all(line_dedup.within(a, b, k) == (edit_distance(a, b) <= k) for k in range(4))


def test_byte_counts_rule_out_no_near_line():
    r = random.Random(5)
    count = lambda text: np.array([np.sum(line_dedup.BINS[np.frombuffer(text, dtype=np.uint8)], dtype=np.uint64)]).view(np.int64)
    for _ in range(2000):
        a = bytes(r.choices(b"abpqrz\xff", k=30))
        b = bytearray(a)
        for _ in range(r.randrange(5)):
            at = r.randrange(len(b))
            b[at : at + r.randrange(2)] = bytes(r.choices(b"abpqrz\xff", k=r.randrange(2)))
        assert line_dedup._may_be_near(count(a), count(bytes(b)), 2)[0] or not line_dedup.within(a, bytes(b), 2)
    assert not line_dedup._may_be_near(count(b"a" * 30), count(b"b" * 30), 2)[0]


def test_repeated_lines(spark):
    r = random.Random(2)
    base = ["".join(r.choice("abcdefgh ") for _ in range(n)) for n in (30, 31, 45, 60, 33, 15, 17, 22, 29)]
    edited = [b[:k] + "Z" + b[k + drop :] for b in base for k, drop in ((0, 0), (9, 1), (20, 2), (len(b), 0))]
    short = ["}", "ab", "ac", "All rights reserved", "b" * 14, "b" * 13 + "c"]
    lines = [*base, *edited, *short, "short", "short", "", "é" * 20]
    rows = [(i, "\n".join(r.sample(lines, 4))) for i in range(40)] + [(90, None), (91, "")]
    seen, expected = [], {}
    for i, text in rows:
        own = [x for x in (text or "").split("\n") if x]
        gone = 0
        for x in own:
            gone += any(edit_distance(x.encode(), y.encode()) <= min(2, len(x.encode()) // 15, len(y.encode()) // 15) for y in seen)
            seen.append(x)
        expected[i] = (len(own), gone)
    found = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_lines, r.n_removed) for r in found} == expected


def test_near_duplicates(docs, rows):
    sets = []
    for r in rows:
        w = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), r[1] or ""))
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    group = [r[0] for r in rows]
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    assert result(ngram_join.link(docs), "doc_id", "n_shingles", "component_id") == Counter((r[0], len(s), g) for r, s, g in zip(rows, sets, group))
    kept = ngram_join.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({g for s, g in zip(sets, group) if s} | {r[0] for r, s in zip(rows, sets) if not s})


def test_contamination(spark, docs, rows):
    long = rows[0][1].split("\n")[0]
    benchmark = spark.createDataFrame([(1, re.sub("[a-z]", lambda m: m[0].upper(), long)), (2, "One, two THREE!"), (3, None), (4, ""), (None, "a" * 500)], "item_id long, text string")
    found = {r.doc_id: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert (found[0].n_hit, found[0]["items"]) == (25, ["1"])
    assert (found[44].n_hit, found[44]["items"]) == (3, ["2"])
    assert found[49]["items"] == [""] and found[40].n_hit == found[41].n_hit == 0
    assert {r.doc_id for r in decontamination.remove_contaminated(docs, benchmark).collect()} == {
        i for i, r in found.items() if not (r.n_hit and 20 * r.n_hit >= r.n_words)
    }


def test_token_counts_equal_the_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    r = random.Random(1)
    parts = ["a", " ", "\n", "the", "1", "²", "'s", "é", "\t", "!", "\x1c", "　", "՘", "<|endoftext|>", "aaa"]
    texts = ["".join(r.choice(parts) for _ in range(r.randrange(14))) for _ in range(500)] + [None, "", "ab" * 3000]
    library = tokenizers.Tokenizer.from_file(path)
    found = token_counts.count_tokens(spark.createDataFrame([(t,) for t in texts], "text string"), path).collect()
    assert Counter((r.text, r.n_tokens) for r in found) == Counter((t, len(library.encode(t or "", add_special_tokens=False).ids)) for t in texts)


def test_nearest_vectors(spark):
    r = random.Random(4)
    vectors = [(i, [r.choice([-1.0, 0.25, 0.5, r.gauss(0, 1)]) for _ in range(6)]) for i in range(600)]
    odd = [(50, vectors[3][1]), (700, None), (701, [None] * 6), (702, [float("nan")] * 6), (None, [1.0] * 6)]
    whole = [(i, [int(256 * x // 1) for x in v]) for i, v in [*vectors, odd[0]]]
    expected = Counter()
    for n, (q, v) in enumerate(whole):
        if q % 50 == 0:
            scores = sorted((-sum(a * b for a, b in zip(v, w)), i) for m, (i, w) in enumerate(whole) if m != n)
            expected.update((q, k, i, -s) for k, (s, i) in enumerate(scores[:5], 1))
    found = vector_search.nearest(spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>"))
    assert result(found, "query_id", "rank", "vec_id", "score") == expected


def test_mix_meets_targets(spark):
    r = random.Random(6)
    rows = [(i, "w " * r.randrange(1, 60), s) for i, s in enumerate(["a"] * 900 + ["b"] * 300 + ["c"] * 60 + [None] * 200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix(docs, mixing.cyclic_weights(docs)).collect()
    for s in ("a", "b", "c", None):
        own = [r for r in found if r.source == s]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 60
        assert max(r.copies for r in own) <= 3
    assert abs(sum({r.source: r.target for r in found}.values()) - sum(r.size for r in found)) < 1e-3


def test_toxicity_learns_words_and_sees_through_disguise(spark):
    r = random.Random(8)
    plain = ["river", "table", "green", "walk", "seven", "cloud"]
    rows = [(i, " ".join(r.choice(plain) for _ in range(30)) + f" n{i}" + (" grumblefot" if i % 5 == 0 else ""), int(i % 5 == 0)) for i in range(300)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    assert set(lexicon.weights) == {"grumblefot"}
    new = spark.createDataFrame([(1, "you GRUMBLEF0T"), (2, "green river"), (3, None), (4, ""), (5, "grumblefoted")], "doc_id long, text string")
    assert {r.doc_id for r in toxicity.score(new, lexicon).collect() if r.score >= 0.3} == {1}
    assert toxicity.learn(labelled, labelled.limit(0)).weights == {}


def test_rare_toxic_words_count_among_many_labels(spark):
    texts = ["table grumblefot"] * 400 + ["table refunfo"] * 7 + ["table river"] * 3000 + ["the grumblefot inn"] * 6
    rows = [(i, t + "!" * (i % 60) + "." * (i // 60), int(i < 407)) for i, t in enumerate(texts)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn(labelled.select("doc_id", "text"), labelled.select("doc_id", "toxic"))
    assert set(lexicon.weights) == {"grumblefot", "refunfo"}
    assert set(lexicon.exceptions) >= {"the grumblefot", "grumblefot inn"}


def test_language_model_prefers_familiar_order(spark):
    r = random.Random(9)
    texts = [" ".join(r.choice(["red fox runs", "blue sea sleeps"]) for _ in range(20)) for _ in range(60)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    known = suffix_tree_lm.count_words(docs)
    new = spark.createDataFrame([("red fox runs red fox runs",), ("fox red fox runs runs red",), ("",), (None,)], "text string")
    found = {r.text: r.gain for r in suffix_tree_lm.score(new, suffix_tree_lm.train(docs, known)).collect()}
    gains = [found[r.text] for r in new.collect()]
    assert gains[0] > 1 and gains[0] > gains[1] and gains[2] == gains[3]


def test_language_model_equals_its_definition(spark, monkeypatch):
    monkeypatch.setattr(suffix_tree_lm, "FREQUENT", 0.03)  # some sequences are frequent, others not
    r = random.Random(11)
    texts = [" ".join(r.choice(["a b c", "b c a", "c d", "e", "a d e"]) for _ in range(r.randrange(9))) for _ in range(60)]
    seen = Counter()
    for t in texts:
        w = ["", *t.split(), ""]
        seen.update(tuple(w[i : i + k]) for k in (1, 2, 3) for i in range(k == 1, len(w) - k + 1))
    tokens, distinct = (f([n for s, n in seen.items() if len(s) == 1]) for f in (sum, len))

    def log_p(context, word):
        """The log probability of the word after the longest kept suffix of the context."""
        if not context:
            return np.log((seen[(word,)] + 0.5) / (tokens + 0.5 * (distinct + 1)))
        after = {s[-1]: n for s, n in seen.items() if s[:-1] == context and n > 1}
        below = {w: log_p(context[1:], w) for w in {*after, word}}
        total = seen[context]
        if not after:
            return below[word]
        rest = max(1 - sum(n - 0.6 for n in after.values()) / total, 1e-9)
        unseen = np.log(rest / max(1 - sum(np.exp(below[w]) for w in after), 1e-9))
        gain = sum(n * (np.log((n - 0.6) / total) - below[w]) for w, n in after.items()) + (total - sum(after.values())) * unseen
        if gain < 3:
            return below[word]
        return np.log((after[word] - 0.6) / total) if word in after else below[word] + unseen

    docs = spark.createDataFrame([(t,) for t in [*texts, "a b x c", "d d a b"]], "text string")
    tree = suffix_tree_lm.train(docs.limit(60), suffix_tree_lm.count_words(docs.limit(60)))
    assert len(tree.keys) and tree.weights.count()
    for row in suffix_tree_lm.score(docs, tree).collect():
        w = ["", *row.text.split(), ""]
        expected = sum(log_p(tuple(w[max(0, i - 2) : i]), w[i]) - log_p((), w[i]) for i in range(1, len(w)))
        assert row.n_tokens == len(w) - 1 and abs(row.gain - expected / np.log(10)) < 1e-6


def test_language_model_learns_sequences_that_are_rare_in_a_large_corpus(spark):
    docs = spark.createDataFrame([("so " * 12500 + ("zig zag" if i < 4 else ""),) for i in range(50)], "text string")
    tree = suffix_tree_lm.train(docs, suffix_tree_lm.count_words(docs))
    found = {r.text: r.gain for r in suffix_tree_lm.score(spark.createDataFrame([("zig zag",), ("zag zig",)], "text string"), tree).collect()}
    assert found["zig zag"] > found["zag zig"] + 2


def test_language_model_leaves_little_on_disk(spark):
    """Each sequence of the tree may take a few numbers in the checkpoints, not a row for every step."""
    r = random.Random(4)
    texts = [" ".join(f"w{r.randrange(20000)}" for _ in range(1000)) for _ in range(40)]
    docs = spark.createDataFrame([(t,) for t in texts * 2], "text string")
    known = suffix_tree_lm.count_words(docs)
    folder = ensure_checkpoint_dir(spark).removeprefix("file:")
    size = lambda: sum(os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names)
    before = size()
    suffix_tree_lm.train(docs, known)
    assert size() - before < 50 * 80_000  # about as many sequences are seen twice


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert suffix_array_dedup.remove_repeated_bytes(none).count() == 0
    assert line_dedup.remove_repeated_lines(none).count() == 0
    assert ngram_join.link(none).count() == 0
    assert mixing.mix(none, mixing.cyclic_weights(none)).count() == 0
    assert decontamination.find_contamination(docs, spark.createDataFrame([], "item_id long, text string")).filter("n_hit > 0").count() == 0


def cancelling_words():
    """Two different words of 1,024 letters, made up so that polynomial hashes modulo a power of two are equal."""
    bits = [bin(i).count("1") % 2 for i in range(1024)]
    return "".join("ab"[b] for b in bits), "".join("ba"[b] for b in bits)


def test_regular_patterns_keep_their_own_hash(spark):
    a, b = cancelling_words()
    same = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"{same} {a}"), (2, f"{same} {b}"), (3, a), (4, b)], "doc_id long, text string")
    assert len(set(flat.Words(pa.array([a, b])).hashes().tolist())) == 2
    assert {r.n_removed for r in substring_dedup.remove_repeated_passages(docs).collect()} == {0}
    assert {r.n_removed for r in line_dedup.remove_repeated_lines(docs).collect()} == {0}
    assert {r.component_id for r in ngram_join.link(docs.filter("doc_id > 2")).collect()} == {3, 4}


def test_hits_inside_exceptions_do_not_count():
    r = random.Random(8)
    lexicon = toxicity.Lexicon({"bad": 2.0, "worse": 3.0, "x": 5.0}, ["bad luck", "not bad", "bad x bad", "luck worse"])
    for _ in range(300):
        text = " ".join(r.choices(["bad", "luck", "not", "worse", "x", "fine"], k=r.randrange(12)))
        spans = lambda phrases: [(m.start(), m.start() + len(p), p) for p in phrases for m in re.finditer(rf"(?=\b{p}\b)", text)]
        harmless = spans(lexicon.exceptions)
        total = sum(lexicon.weights[p] for a, b, p in spans(lexicon.weights) if not any(x <= a and b <= y for x, y, _ in harmless))
        assert np.isclose(toxicity.pressures(lexicon, [text])[0], total / np.log(10 + len(text)))


def test_very_long_texts_take_seconds():
    start = time.monotonic()
    toxicity.pressures(toxicity.Lexicon({"bad": 2.0}, ["bad luck"]), ["bad luck bad " * 80_000])
    vocabulary = token_counts.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    r = random.Random(9)
    letters = "".join(r.choices("abcdefghinorst", k=300_000))
    found = token_counts.Counter(vocabulary).count([letters])
    assert time.monotonic() - start < 30
    assert found == [len(pytest.importorskip("tokenizers").Tokenizer.from_str(vocabulary.file).encode(letters, add_special_tokens=False).ids)]
