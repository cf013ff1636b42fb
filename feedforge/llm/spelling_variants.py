"""Spelling variants: words one letter away from a much more frequent one.

The vocabulary is held bit-sliced: for each position and letter, a bitset of the
words that have it there. Reading a word letter by letter, a few AND and OR steps
keep, for all words at once, the set that agrees so far and the sets that agree but
for one replaced, added or missing letter; the latter two read the bitsets one
position further on or back.

Two words one letter apart share their first half or their second half. So the
vocabulary is cut into the groups that share a half, and each group is searched by
its own words. Large groups are cut into blocks that are searched block by block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import ensure_checkpoint_dir

LETTERS = "[A-Za-zÀ-ÿ]+"
#: words of a group that are searched at once, and of those that ask at once
BLOCK, ASKING = 4096, 1024
FOUND = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form", pa.string()), ("form_n", pa.int64())])


def letter_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a row for each run of letters in the text, lower-cased from A to Z, as ``word``."""
    runs = docs.select("*", F.explode(F.regexp_extract_all(F.col(text), F.lit(LETTERS), F.lit(0))).alias("_run"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return runs.withColumn("word", F.translate("_run", upper, upper.lower())).drop("_run")


class Slices:
    """Bitsets over ``words``, rows of code points padded with zeros, by position and letter."""

    def __init__(self, words: np.ndarray):
        self.words = np.zeros((-(-len(words) // 64) * 64, words.shape[1]), dtype=words.dtype)
        self.words[: len(words)] = words
        self.letters = np.unique(words)

    def bits(self, which: np.ndarray) -> np.ndarray:
        """Rows of truth values over the words as bitsets."""
        return np.packbits(which, axis=1).view(np.uint64)

    def at(self, position: int) -> np.ndarray:
        """The bitset of each letter at a position."""
        if not 0 <= position < self.words.shape[1]:
            return np.zeros((len(self.letters), len(self.words) // 64), dtype=np.uint64)
        return self.bits(self.words[:, position] == self.letters[:, None])

    def near(self, asked: np.ndarray, start: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length, those of ``start`` with exactly one letter replaced, added or
        missing, and those that have the same first ``half`` letters."""
        codes = np.searchsorted(self.letters, asked)
        same, same_half = start, start
        replaced = longer = shorter = np.zeros_like(start)
        before, here, after = self.at(-1), self.at(0), self.at(1)
        for i in range(asked.shape[1]):
            known = np.isin(asked[:, i], self.letters)[:, None]
            back, match, on = (np.where(known, b[np.minimum(codes[:, i], len(b) - 1)], np.uint64(0)) for b in (before, here, after))
            replaced = replaced & match | same & ~match
            longer = (longer | same) & on
            shorter = shorter & back | same
            same = same & match
            same_half = same if i + 1 == half else same_half
            before, here, after = here, after, self.at(i + 2)
        sizes = np.count_nonzero(self.words, axis=1)[None]
        of_length = lambda n: self.bits(sizes == n)
        length = asked.shape[1]
        return replaced & of_length(length) | (longer | same) & of_length(length + 1) | shorter & of_length(length - 1), same_half


def _search(group: pa.Table) -> pa.Table:
    """For each asking word, how many indexed words of its unit are near, and the most frequent one."""
    out = []
    lengths = group["shorter"].to_numpy()
    for m in np.unique(lengths):
        rows = group.filter(pa.array(lengths == m)).sort_by([("n", "descending"), ("word", "ascending")])
        words = np.array(rows["word"].to_pylist(), dtype=f"U{m + 1}")
        points = words.view(np.uint32).reshape(len(words), m + 1)
        unit = rows["unit"].combine_chunks().dictionary_encode().indices.to_numpy()
        suffix, indexed, asks = (rows[c].to_numpy() for c in ("suffix", "indexed", "asks"))
        index = np.flatnonzero(indexed)
        if not len(index):
            continue
        slices = Slices(points[index])
        units = np.append(unit[index], np.full(len(slices.words) - len(index), -1))
        size = np.count_nonzero(points, axis=1)
        for length in (m, m + 1):
            asking = np.flatnonzero(asks & (size == length))
            for a in np.split(asking, range(ASKING, len(asking), ASKING)):
                near, same_half = slices.near(points[a, :length], slices.bits(units == unit[a, None]), m // 2)
                near &= np.where(suffix[a, None], ~same_half, ~np.uint64(0))  # those share the first half too and are found there
                if length > m:
                    near &= slices.bits((np.count_nonzero(slices.words, axis=1) == m)[None])  # equal lengths belong to the next class
                found = np.unpackbits(near.view(np.uint8), axis=1)
                hit = np.flatnonzero(found.any(axis=1))
                best = index[found[hit].argmax(axis=1)]  # the index begins with the most frequent words
                counts = rows["n"].to_numpy()[best]
                out.append(pa.table([pa.array(words[a[hit]].tolist(), pa.string()), pa.array(found[hit].sum(axis=1, dtype=np.int64)), pa.array(words[best].tolist(), pa.string()), pa.array(counts)], schema=FOUND))
    return pa.concat_tables(out) if out else FOUND.empty_table()


def near_words(vocabulary: DataFrame, least_letters: int) -> DataFrame:
    """For each word of ``vocabulary(word, n)`` that has any: the number of words exactly one letter
    away, and the most frequent of them with its count; ties go to the first in code-point order."""
    length = F.length("word")

    def halves(shorter) -> list:
        """The two halves that a partner may share, if the shorter of the two has so many letters."""
        h = F.floor(shorter / 2).cast("int")
        return [F.struct(shorter.alias("shorter"), F.lit(s).alias("suffix"), part.alias("half")) for s, part in ((False, F.substring("word", F.lit(1), h)), (True, F.right("word", shorter - h)))]

    keyed = vocabulary.select("word", "n", F.explode(F.array(*halves(length), *halves(length - 1))).alias("k")).filter(F.col("k.shorter") >= least_letters).select("word", "n", "k.*")
    key = ["shorter", "suffix", "half"]
    large = keyed.groupBy(*key).count().filter(F.col("count") > BLOCK).select(*key, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    rows = keyed.join(large, key, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1))).withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    place = lambda index, ask, indexed, asks: F.struct(index.alias("index"), ask.alias("ask"), F.lit(indexed).alias("indexed"), F.lit(asks).alias("asks"))
    own = F.col("own")
    places = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda o: F.when(o == own, F.array(place(own, own, True, True))).otherwise(F.array(place(own, o, True, False), place(o, own, False, True))))
    placed = rows.select("*", F.explode(F.flatten(places)).alias("p"))
    unit = F.concat_ws(" ", "suffix", "p.index", "p.ask", "half")
    buckets = max(1, -(-4 * vocabulary.count() // BLOCK))
    dealt = placed.select(F.pmod(F.xxhash64("shorter", unit), F.lit(buckets)).alias("bucket"), "word", "n", "shorter", "suffix", unit.alias("unit"), "p.indexed", "p.asks")
    found = dealt.groupBy("bucket").applyInArrow(_search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form", "form_n")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select("word", "n_near", "best.form", "best.form_n")


def variants(words: DataFrame, least_letters: int = 6, least_count: int = 5, times: int = 5) -> DataFrame:
    """Every distinct ``word`` of ``words``, a row for each occurrence, with the word it may be a variant of.

    Returns ``(word, form, root, n, n_near, form_n)``. Words with fewer letters or occurrences than the limits are left
    out. ``form`` is the most frequent word exactly one letter away, if it is ``times`` as frequent,
    else null. ``root`` is where forms of forms end: the word itself without a form. Null words are
    ignored, other columns too.
    """
    ensure_checkpoint_dir(words.sparkSession)
    vocabulary = words.filter(F.length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count).checkpoint()
    is_form = F.col("form_n") >= times * F.col("n")
    known = vocabulary.join(near_words(vocabulary, least_letters), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")
    ).checkpoint()
    roots = known.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles the steps that a root is away, and forms grow by a factor
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = stepped.select("word", "root")
        if stepped.filter("moved").isEmpty():
            break
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
