"""Language-model scores from a probabilistic suffix tree over words.

The tree's states are contexts of one to ``DEPTH`` previous words. A
context is kept only where the distribution of the next word diverges
enough from that after its longest kept suffix, which also gives the
probability of the words that the context hasn't shown. A text's
probability is the product over its words and its end, each given the
longest kept suffix of the words before it. At the root stand the word
frequencies, one of them for all unknown words; they also serve as the
base to compare with.

The tree is a table that grows with the texts: each word sequence has a
weight, such that the weights of all sequences in a text add up to what
the tree gains over the word frequencies. Texts meet it in buckets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage, ensure_checkpoint_dir
from .buckets import bucket_count, columns, deal, deal_owned, owned, run_starts
from .flat import BASE, Words, free_name, mix, per_text, slices

#: Words in a context
DEPTH = 2
#: Words and sequences with at least this share of all tokens are in a table that every task holds; others meet in buckets.
FREQUENT = 1e-5
#: The tree has the word sequences seen this often or more
LEAST_COUNT = 2
#: Texts ask for their sequences' weights in so many steps, each for its share of the hashes: that takes less room on disk
STEPS = 3
#: Divergence, in nats over all occurrences, that keeps a context; and what smoothing takes from each count
DIVERGENCE, DISCOUNT = 3.0, 0.6


@dataclass
class Frequencies:
    """Hashes and counts of the frequent words, the text's end (``END``) among
    them, the numbers of all tokens, distinct tokens and texts, and the table
    ``every(word, count)`` of all words and the end."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    distinct: int
    texts: int
    every: DataFrame


@dataclass
class SuffixTree:
    """``weights(bucket, keys, weights)`` of word sequences by their hash, many in a row; those of
    frequent ones, zeros too, are in ``keys`` (sorted) and ``values`` instead."""

    weights: DataFrame
    keys: np.ndarray
    values: np.ndarray


END = np.uint64(10)


def _tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of each text's words, with an end before and after them, and the text of each."""
    words = Words(column, lower=True)
    text = np.repeat(np.arange(len(words.counts)), words.counts + 2)
    tokens = np.full(len(text), END)
    tokens[np.arange(len(words.starts)) + 2 * words.texts() + 1] = words.hashes()
    return tokens, text


def _longer(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """The hashes of sequences from those of all their words but the last, and of all but the first."""
    return mix(contexts * np.uint64(BASE) + suffixes)


def _hashes(tokens: np.ndarray) -> Iterator[np.ndarray]:
    """The hashes of the sequences that begin at each token, for each length from 1 to DEPTH + 1."""
    yield tokens
    for _ in range(DEPTH):
        tokens = _longer(tokens[:-1], tokens[1:])
        yield tokens


def _within(text: np.ndarray, length: int) -> np.ndarray:
    """Where sequences within one text begin. The end after a text is no sequence of its own."""
    span = max(length, 2) - 1
    return np.flatnonzero(text[:-span] == text[span:])


def train(docs: DataFrame, known: Frequencies) -> SuffixTree:
    """The tree of all texts of ``docs(text)``, whose word frequencies are ``known``.

    Sequences travel as a context and a suffix, from which their own hash follows. They meet
    their equals first, then their suffix, then the others of their context.
    """
    n, whole, least = np.uint64(bucket_count(docs)), known.tokens + 0.5 * (known.distinct + 1), known.tokens * FREQUENT

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            keys, times = part.column("word").to_numpy().view(np.uint64), part.column("count").to_numpy()
            yield deal(keys % n, keys=keys, times=times, log_ps=np.log((times + 0.5) / whole), weights=np.zeros(len(keys)))

    def count(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            tokens, text = _tokens(part.column("text"))
            shorter, at = next(islice(_hashes(tokens), length - 2, None)), _within(text, length)
            keys, first, times = np.unique(_longer(shorter[at], shorter[at + 1]), return_index=True, return_counts=True)
            first = at[first]
            yield deal(keys % n, contexts=shorter[first], suffixes=shorter[first + 1], times=times)

    def add(group: pa.Table) -> pa.Table:
        contexts, suffixes, times = columns(group, "contexts", "suffixes", "times")
        contexts, suffixes = contexts.view(np.uint64), suffixes.view(np.uint64)
        _, first, at = np.unique(_longer(contexts, suffixes), return_index=True, return_inverse=True)
        times = np.bincount(at, weights=times, minlength=len(first)).astype(np.int64)
        often = times >= LEAST_COUNT
        first = first[often]
        return pa.Table.from_batches([deal(suffixes[first] % n, contexts=contexts[first], suffixes=suffixes[first], times=times[often])])

    def meet_suffix(group: pa.Table, shorter: pa.Table) -> pa.Table:
        (contexts, suffixes, times), (keys, log_ps) = columns(group, "contexts", "suffixes", "times"), columns(shorter, "keys", "log_ps")
        order = np.argsort(keys)
        below, _ = _look_up(keys[order], log_ps[order], suffixes)
        contexts, suffixes = contexts.view(np.uint64), suffixes.view(np.uint64)
        return pa.Table.from_batches([deal(contexts % n, contexts=contexts, keys=_longer(contexts, suffixes), times=times, below=below)])

    def weigh(group: pa.Table, shorter: pa.Table, longest: bool) -> pa.Table:
        (contexts, keys, times, below), (held, totals) = columns(group, "contexts", "keys", "times", "below"), columns(shorter, "keys", "times")
        if not len(keys):
            return empty
        order = np.argsort(held)
        contexts, at = np.unique(contexts, return_inverse=True)
        total, _ = _look_up(held[order], totals[order], contexts)
        sums = lambda values: np.bincount(at, weights=values, minlength=len(contexts))
        value = np.log((times - DISCOUNT) / total[at])
        # words not seen here share the rest in proportion to what the suffix gives them
        rest, free = np.maximum(1 - sums(times - DISCOUNT) / total, 1e-9), np.maximum(1 - sums(np.exp(below)), 1e-9)
        unseen = np.log(rest / free)
        kept = sums(times * (value - below)) + (total - sums(times)) * unseen >= DIVERGENCE
        log_ps, weights = np.where(kept[at], value, below), np.where(kept[at], value - below - unseen[at], 0.0)
        if longest:  # no others build on these, so only those that the tree gets matter
            needed = (weights != 0) | (times >= least)
            keys, times, log_ps, weights = keys[needed], times[needed], log_ps[needed], weights[needed]
        contexts, none = contexts[kept], np.zeros(kept.sum())
        keys = np.append(keys, contexts).view(np.uint64)
        # a context's second entry adds to its weight only
        return pa.Table.from_batches([deal(keys % n, keys=keys, times=np.append(times, none.astype(np.int64)), log_ps=np.append(log_ps, none), weights=np.append(weights, unseen[kept]))])

    def total(group: pa.Table) -> pa.Table:
        keys, times, weights = columns(group, "keys", "times", "weights")
        keys, at = np.unique(keys, return_inverse=True)
        times, weights = (np.bincount(at, weights=w, minlength=len(keys)).astype(float) for w in (times, weights))
        frequent, keys = times >= least, keys.view(np.uint64)
        parts = [deal(keys[m] % n, keys=keys[m], weights=weights[m]) for m in (frequent, ~frequent & (weights != 0))]
        return pa.concat_tables(pa.Table.from_batches([p]).append_column("frequent", pa.array([i == 0] * p.num_rows, pa.bool_())) for i, p in enumerate(parts))

    sequences, level_type = "bucket long, contexts array<long>, suffixes array<long>, times array<long>", "bucket long, keys array<long>, times array<long>, log_ps array<double>, weights array<double>"
    empty = pa.Table.from_batches([deal(np.zeros(0, np.uint64), keys=np.zeros(0, np.uint64), times=np.zeros(0, np.int64), log_ps=np.zeros(0), weights=np.zeros(0))])
    levels = [known.every.mapInArrow(words, level_type)]
    for length in range(2, DEPTH + 2):
        # one length at a time takes less room on disk
        own = docs.select("text").mapInArrow(partial(count, length=length), sequences)
        own = own.groupBy("bucket").applyInArrow(add, sequences)
        longest = length > DEPTH
        # checkpoints stay, so only what saves more than it takes gets one
        own = cut_lineage(own) if longest else own
        meet = lambda own, column, f, kind: own.groupBy("bucket").cogroup(levels[-1].select("bucket", "keys", column).groupBy("bucket")).applyInArrow(f, kind)
        own = meet(own, "log_ps", meet_suffix, "bucket long, contexts array<long>, keys array<long>, times array<long>, below array<double>")
        own = meet(own, "times", partial(weigh, longest=longest), level_type)
        levels.append(own if longest else cut_lineage(own))
    weights = reduce(DataFrame.union, levels).select("bucket", "keys", "times", "weights")
    weights = cut_lineage(weights.groupBy("bucket").applyInArrow(total, "bucket long, keys array<long>, weights array<double>, frequent boolean"))
    keys, values = columns(weights.filter("frequent").select("keys", "weights").toArrow(), "keys", "weights")
    keys = keys.view(np.uint64)
    order = np.argsort(keys)
    return SuffixTree(weights.filter("not frequent").drop("frequent"), keys[order], values[order])


def _word_pairs(part: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Each text's distinct words, the text, and how often it has them."""
    words = Words(part.column("text"), lower=True)
    hashes, text = words.hashes(), words.texts()
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    first = np.flatnonzero(run_starts(hashes, text))
    return hashes[first], text[first], np.diff(np.append(first, len(hashes)))


def count_words(docs: DataFrame) -> Frequencies:
    """The word frequencies of all texts of ``docs(text)``."""
    n = bucket_count(docs)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            h, _, times = _word_pairs(part)
            h, at = np.unique(h, return_inverse=True)
            yield deal(h % np.uint64(n), words=h, times=np.bincount(at, weights=times).astype(np.int64))

    def add(group: pa.Table) -> pa.Table:
        h, times = columns(group, "words", "times")
        h, at = np.unique(h, return_inverse=True)
        return pa.table({"word": h, "count": np.bincount(at, weights=times).astype(np.int64)})

    counts = docs.select("text").mapInArrow(totals, "bucket long, words array<long>, times array<long>").groupBy("bucket").applyInArrow(add, "word long, count long")
    counts = cut_lineage(counts)
    texts = docs.count()
    tokens, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    tokens, distinct = tokens + texts, distinct + (texts > 0)
    top = counts.filter(F.col("count") >= tokens * FREQUENT).toArrow()
    words = np.append(top["word"].to_numpy().view(np.uint64), END)
    order = np.argsort(words)
    every = counts.union(docs.sparkSession.range(1).select(F.lit(int(END)).cast("long"), F.lit(texts).cast("long")))
    return Frequencies(words[order], np.append(top["count"].to_numpy(), texts)[order], tokens, distinct, texts, every)


def word_scores(docs: DataFrame, known: Frequencies) -> DataFrame:
    """For ``docs(row, text, learn)``, sums over each text's words ``(row, n_known,
    log_counts)``: how many are known, and the log10 of their counts plus 0.5. Counts come
    from rows with ``learn``. Rows of equal ``row`` are equal and add up.

    Frequent words are looked up; only the others meet in buckets, so no word brings
    every document to one place.
    """
    n = bucket_count(docs)
    frequent = docs.sparkSession.sparkContext.broadcast((known.words, known.counts))
    part_type = "bucket long, rows array<long>, known array<long>, logs array<double>"

    def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common, c = frequent.value
        for part in slices(batches):
            h, text, times = _word_pairs(part)
            rows = part.column("row").to_numpy()
            at = np.minimum(np.searchsorted(common, h), max(0, len(common) - 1))
            found = common[at] == h if len(common) else np.zeros(len(h), dtype=bool)
            first = np.searchsorted(text, np.arange(len(rows) + 1))
            logs = per_text(np.where(found, times * np.log10(c[at] + 0.5), 0.0) if len(common) else np.zeros(len(h)), first)
            settled = deal(mix(rows.view(np.uint64)) % np.uint64(n), rows=rows, known=per_text(np.where(found, times, 0), first), logs=logs)
            rare = ~found
            learn = part.column("learn").to_numpy(zero_copy_only=False)[text[rare]].astype(np.int64)
            others = deal(h[rare] % np.uint64(n), words=h[rare], rows=rows[text[rare]], times=times[rare], learn=learn)
            for batch, own in ((settled, True), (others, False)):
                by_name = dict(zip(batch.schema.names, batch.columns))
                yield pa.RecordBatch.from_arrays(
                    [by_name["bucket"], pa.array(np.full(batch.num_rows, own)), *(by_name.get(c, pa.nulls(batch.num_rows, t)) for c, t in kinds.items())], ["bucket", "settled", *kinds]
                )

    kinds = {c: pa.list_(pa.float64() if c == "logs" else pa.int64()) for c in ("rows", "known", "logs", "words", "times", "learn")}

    def look_up(group: pa.Table) -> pa.Table:
        done = group.filter(group["settled"])
        rows, known, logs = columns(done, "rows", "known", "logs")
        h, r, times, learn = columns(group.filter(pc.invert(group["settled"])), "words", "rows", "times", "learn")
        _, at = np.unique(h, return_inverse=True)
        c = np.bincount(at, weights=times * learn)[at] if len(h) else np.zeros(0)
        own, at = np.unique(r, return_inverse=True)
        sums = [np.bincount(at, weights=w, minlength=len(own)) for w in (times * (c > 0), times * np.log10(c + 0.5))]
        rows, known, logs = np.append(rows, own), np.append(known, sums[0].astype(np.int64)), np.append(logs, sums[1])
        return pa.Table.from_batches([deal(mix(rows.view(np.uint64)) % np.uint64(n), rows=rows, known=known, logs=logs.astype(float))])

    def sum_up(group: pa.Table) -> pa.Table:
        rows, known, logs = columns(group, "rows", "known", "logs")
        own, at = np.unique(rows, return_inverse=True)
        return pa.table({"row": own, "n_known": np.bincount(at, weights=known).astype(np.int64), "log_counts": np.bincount(at, weights=logs)})

    dealt = docs.mapInArrow(scatter, "bucket long, settled boolean, rows array<long>, known array<long>, logs array<double>, words array<long>, times array<long>, learn array<long>")
    return dealt.groupBy("bucket").applyInArrow(look_up, part_type).groupBy("bucket").applyInArrow(sum_up, "row long, n_known long, log_counts double")


def _look_up(sorted_keys: np.ndarray, values: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The value of each key, 0 where it has none, and whether it has one."""
    if not len(sorted_keys):
        return np.zeros(len(keys)), np.zeros(len(keys), dtype=bool)
    at = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    found = sorted_keys[at] == keys
    return np.where(found, values[at], 0.0), found


def score(docs: DataFrame, tree: SuffixTree) -> DataFrame:
    """``docs(text, ...)`` with ``n_tokens`` (words and the end) and ``gain``, by how much the
    text's log10 probability lies above that of its word frequencies. A null text is an
    empty one. Columns of these names are replaced."""
    n = bucket_count(docs)
    frequent = docs.sparkSession.sparkContext.broadcast((tree.keys, tree.values))
    docs = docs.drop("n_tokens", "gain")
    same = free_name(docs, "same")
    docs = docs.withColumn(same, F.xxhash64(F.coalesce("text", F.lit(""))))
    settled = {"rows": pa.int64(), "gains": pa.float64(), "tokens": pa.int64(), "copies": pa.int64()}
    asked = {"keys": pa.int64(), "owners": pa.int64(), "lengths": pa.int32()}
    spell = lambda kinds: "bucket long, " + ", ".join(f"{c} array<{ {pa.int64(): 'long', pa.int32(): 'int', pa.float64(): 'double'}[t]}>" for c, t in kinds.items())

    in_step = lambda keys, step: (keys >> np.uint64(32)) % np.uint64(STEPS) == step

    def ask(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            tokens, text = _tokens(part.column("text"))
            rows, gains, rare = part.column("row").to_numpy(), np.zeros(part.num_rows), []
            for length, keys in enumerate(_hashes(tokens), 1):
                at = _within(text, length)
                at = at[in_step(keys[at], step)]
                values, found = _look_up(*frequent.value, keys[at])
                gains += np.bincount(text[at], weights=values, minlength=len(gains))
                rare.append((keys[at[~found]], text[at[~found]]))
            keys, owners = (np.concatenate(c) for c in zip(*rare))
            order = np.argsort(owners.astype(np.uint16 if len(rows) < 1 << 16 else np.int64), kind="stable")  # short keys sort in linear time
            keys, owners = keys[order], owners[order]
            first = step == 0  # texts and their tokens count once
            sizes, copies = (np.bincount(text, minlength=len(rows)) - 1) * first, np.full(len(rows), int(first))
            for batch in (deal_owned(keys % np.uint64(n), rows[owners], {"keys": keys}), deal(mix(rows.view(np.uint64)) % np.uint64(n), rows=rows, gains=gains, tokens=sizes, copies=copies)):
                by_name = dict(zip(batch.schema.names, batch.columns))
                kinds = asked | settled
                yield pa.RecordBatch.from_arrays([by_name["bucket"], *(by_name.get(c, pa.nulls(batch.num_rows, pa.list_(t))) for c, t in kinds.items())], ["bucket", *kinds])

    def hold(batches: Iterator[pa.RecordBatch], step: int) -> Iterator[pa.RecordBatch]:
        for part in batches:
            keys, weights = columns(pa.Table.from_batches([part]), "keys", "weights")
            keys = keys.view(np.uint64)
            own = in_step(keys, step)
            yield deal(keys[own] % np.uint64(n), keys=keys[own], weights=weights[own])

    def answer(group: pa.Table, held: pa.Table) -> pa.Table:
        (keys, owners), (own, weights) = owned(group, ("keys",), ()), columns(held, "keys", "weights")
        order = np.argsort(own)
        gains, found = _look_up(own[order], weights[order], keys)
        owners, at = np.unique(owners[found], return_inverse=True)
        gains = np.bincount(at, weights=gains[found], minlength=len(owners)).astype(float)
        none = np.zeros(len(owners), dtype=np.int64)
        rows, gains, tokens, copies = (np.append(a, b) for a, b in zip(columns(group, *settled), (owners, gains, none, none)))
        return pa.Table.from_batches([deal(mix(rows.view(np.uint64)) % np.uint64(n), rows=rows, gains=gains.astype(float), tokens=tokens, copies=copies)])

    def sum_up(group: pa.Table) -> pa.Table:
        rows, *values = columns(group, *settled)
        rows, at = np.unique(rows, return_inverse=True)
        gains, tokens, copies = (np.bincount(at, weights=v, minlength=len(rows)) for v in values)
        return pa.table({same: rows, "gain": gains.astype(float), "tokens": tokens.astype(np.int64), "copies": copies.astype(np.int64)})

    answers = []
    for step in range(STEPS):
        held = tree.weights.mapInArrow(partial(hold, step=step), "bucket long, keys array<long>, weights array<double>")
        questions = docs.select(F.col(same).alias("row"), "text").mapInArrow(partial(ask, step=step), spell(asked | settled))
        answered = questions.groupBy("bucket").cogroup(held.groupBy("bucket")).applyInArrow(answer, spell(settled))
        answers.append(cut_lineage(answered.groupBy("bucket").applyInArrow(sum_up, f"{same} long, gain double, tokens long, copies long")))
    # equal texts have asked under one number, and gain the same
    sums = reduce(DataFrame.union, answers).groupBy(same).agg(F.expr("sum(tokens) div sum(copies)").alias("n_tokens"), (F.sum("gain") / F.sum("copies") / float(np.log(10))).alias("gain"))
    return docs.join(sums, same).drop(same)


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probabilities of each document under the suffix tree and under word frequencies;
    a fifth of the ids is held out from learning."""
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    docs = docs.withColumn("held_out", F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1).withColumn("row", F.xxhash64("doc_id", "text"))
    training = docs.filter("not held_out")
    known = count_words(training)
    scored = cut_lineage(score(docs, train(training, known)).drop("text"))
    sums = word_scores(docs.select("row", "text", (~F.col("held_out")).alias("learn")), known)
    copies = scored.groupBy("row").agg(F.count("*").alias("copies"))
    base = sums.join(copies, "row").select("row", F.expr("n_known div copies").alias("words"), (F.col("log_counts") / F.col("copies")).alias("logs"))
    whole = float(np.log10(known.tokens + 0.5 * (known.distinct + 1)))
    base_score = F.col("logs") + float(np.log10(known.texts + 0.5)) - F.col("n_tokens") * whole
    return scored.join(base, "row").select(
        "doc_id", "held_out", "n_tokens", (F.col("words") + int(known.texts > 0)).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"), base_score.alias("base_score"), (base_score + F.col("gain")).alias("score"),
    )
