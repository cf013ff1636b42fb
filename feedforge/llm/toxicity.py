"""Toxicity scores from a learned lexicon.

Texts are folded first: lower case, look-alike letters of other scripts
and digits written for letters. An Aho-Corasick automaton then finds all
lexicon words in one pass. The weights of the hits, without those inside
exception phrases, are set against the text's length and turned into a
probability. Words, weights and exceptions are learned from labelled rows.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from dataclasses import dataclass, field
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .flat import free_name, with_results

#: digits and signs written for letters, then Cyrillic and Greek letters that look like Latin ones
LOOKALIKES = "013457@$" + "асеорхуіјѕԁһ" + "αεικνορτυχ"
LETTERS = "oieastas" + "aceopxyijsdh" + "aeiknoptux"
#: labelled rows that the lexicon is learned from, at most
LABELLED_ROWS = 20_000
#: rows of its kind that a lexicon word or an exception is in, at least
LEAST_ROWS = 3
THRESHOLD = 0.3


@dataclass
class Lexicon:
    """Weights of toxic words, phrases in which they are harmless, and the
    probability curve over ``pressure``."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: list[str] = field(default_factory=list)
    intercept: float = -20.0
    slope: float = 0.0

    def probability(self, pressure: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.intercept + self.slope * pressure, -50, 50)))


FOLD = str.maketrans(LOOKALIKES, LETTERS)


def pressures(lexicon: Lexicon, texts: list[str | None]) -> np.ndarray:
    """Each text's weight of hits, damped by the logarithm of its length."""
    if not lexicon.weights:
        return np.zeros(len(texts))
    automaton = ahocorasick.Automaton()
    for phrase in [*lexicon.weights, *lexicon.exceptions]:
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    out = []
    for text in texts:
        folded, hits, harmless = (text or "").lower().translate(FOLD), [], []
        for last, phrase in automaton.iter(folded):
            first = last - len(phrase) + 1
            if not folded[first - 1 : first].isalpha() and not folded[last + 1 : last + 2].isalpha():
                (hits if phrase in lexicon.weights else harmless).append((first, last, phrase))
        # both lists are in order of their ends: a hit is inside an exception if one that ends no earlier starts no later
        ends = [y for _, y, _ in harmless]
        starts = [*accumulate((x for x, _, _ in reversed(harmless)), min)][::-1] + [len(folded)]
        total = sum(lexicon.weights[p] for a, b, p in hits if starts[bisect_left(ends, b)] > a)
        out.append(total / math.log(10 + len(folded)))
    return np.array(out)


def learn(docs: DataFrame, labels: DataFrame, rows: int = LABELLED_ROWS) -> Lexicon:
    """A lexicon from ``docs(doc_id, text)`` and ``labels(doc_id, toxic)``.

    Fits on at most ``rows`` labelled rows, picked by a hash of their id. A word
    enters when it is far more frequent in toxic rows than chance allows; a
    pair of words is an exception when it holds a lexicon word and mostly
    clean rows have it. Without toxic rows, or without clean ones, nothing is toxic.
    """
    picked = labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = picked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    folded = F.translate(F.lower(F.coalesce("text", F.lit(""))), LOOKALIKES, LETTERS)
    sample = docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text").distinct()
    sample = sample.withColumn("words", F.split(folded, r"\P{L}+"))
    n = {r.toxic: r.n for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    if not n.get(1) or not n.get(0):
        return Lexicon()

    def weighed(terms: DataFrame) -> DataFrame:
        t, c = F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
        counted = terms.groupBy("term").agg(t.alias("t"), c.alias("c"))
        odds = F.log((F.col("t") + 0.5) / (n[1] + 1)) - F.log((F.col("c") + 0.5) / (n[0] + 1))
        return counted.withColumn("odds", odds).withColumn("z", F.col("odds") / F.sqrt(1 / (F.col("t") + 0.5) + 1 / (F.col("c") + 0.5)))

    words = sample.select("toxic", F.explode(F.array_distinct("words")).alias("term")).filter("length(term) > 2")
    found = weighed(words).filter((F.col("t") >= LEAST_ROWS) & (F.col("odds") > 2) & (F.col("z") > 3)).collect()
    weights = {r.term: r.odds for r in found}
    pairs = F.expr("transform(sequence(1, greatest(size(words) - 1, 1)), i -> concat_ws(' ', get(words, i - 1), get(words, i)))")
    pairs = sample.select("toxic", F.explode(F.array_distinct(pairs)).alias("term"))
    pairs = pairs.filter(F.substring_index("term", " ", 1).isin(*weights) | F.substring_index("term", " ", -1).isin(*weights))
    exceptions = [r.term for r in weighed(pairs).filter(f"c >= {LEAST_ROWS} and odds < 0").collect()]
    lexicon = Lexicon(weights, exceptions)
    scored = with_results(sample.select("toxic", "text"), "pressure double", lambda part: [pressures(lexicon, part.column("text").to_pylist())])
    table = scored.select("toxic", "pressure").toArrow()
    lexicon.intercept, lexicon.slope = _curve(table["pressure"].to_numpy(), table["toxic"].to_numpy())
    return lexicon


def _curve(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Logistic regression of y on x by Newton steps, lightly damped."""
    x, w = np.column_stack([np.ones(len(x)), x]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x.T * (p * (1 - p))) @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * w)
        w += np.clip(step, -2, 2)
    return float(w[0]), float(w[1])


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs(text, ...)`` with ``score``, the probability that the text is toxic,
    from the text alone. Null and empty texts get that of a text without hits.
    A column of that name is replaced."""
    return with_results(docs, "score double", lambda part: [lexicon.probability(pressures(lexicon, part.column("text").to_pylist()))])


def remove_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the documents that score ``threshold`` or more."""
    whole = free_name(docs, "whole")
    scored = score(docs.select("text", F.struct(*docs.columns).alias(whole)), lexicon)
    return scored.filter(F.col("score") < threshold).select(f"{whole}.*")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document; a quarter of the ids is held out from learning."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    lexicon = learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out))
    return score(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
