"""N-gram Jaccard join: documents whose sets of word shingles are alike.

Two sets that are alike share a token among the first few of each, under
any order of all tokens that both use. The join takes its candidates from
an order with rare tokens first and lets a pair through only if it also
shares such a token under two other orders; then it counts the true
overlap.

Documents with equal sets form one class and are compared once. Shingles
that only one class has can't be shared, so a class where they make up
more than a quarter has no partner and leaves early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.graphs import components
from ..session import cut_lineage, ensure_checkpoint_dir
from .buckets import bucket_count, deal_owned, owned, run_starts
from .flat import Words, free_name, mix, order_id, per_text, slices

WIDTH, PERCENT = 5, 75
#: passes that compare with one class a token before all unconnected pairs are compared; the result is the same with any number
HUBS = 3


def shingles(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, as hashes, and the text of each."""
    words = Words(column, lower=True)
    hashes = words.hashes()
    at, found = words.windows(hashes, width)
    text = words.texts()[at]
    short = np.flatnonzero((words.counts > 0) & (words.counts < width))
    for size in np.unique(words.counts[short]).tolist():
        own = short[words.counts[short] == size]
        at, whole = words.windows(hashes, size)
        found = np.append(found, whole[np.isin(at, words.first[own])])
        text = np.append(text, own)
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = run_starts(found, text)
    return found[new], text[new]


def _prefix(values: np.ndarray, size: int, percent: int) -> int:
    """How many of a class's shared shingles belong to its prefix, if those
    that no other class has come first."""
    return size - -(-percent * size // 100) + 1 - (size - len(values))


def _links(near: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links ``(a, b)`` that connect all classes that are alike.

    In a large group of near copies almost all pairs are alike, and a few of
    them connect it. So each class is first compared with one other that shares a
    prefix token, in each of ``HUBS`` passes with the next that most can agree on;
    first with the one that has the least of its own, as it is the likest to all.
    Then all pairs that the links found so far don't connect are compared.

    ``left`` counts a class's shingles from a token on, rare ones first. The first token
    that a pair has in common must leave both enough for a link, or the pair can't be one.
    """
    links = None
    for hub in range(HUBS + 1):
        if links is None:
            rooted = near.withColumn("root", F.col("class"))
        else:
            roots = components(links).withColumnRenamed("node", "class")
            rooted = near.join(roots, "class", "left").withColumn("root", F.coalesce("root", "class"))
        own = 1 - F.col("shared") / F.col("size") if hub == 0 else F.lit(0.0)
        rooted = rooted.withColumn("turn", F.struct(own.alias("own"), F.xxhash64("class", F.lit(hub)).alias("by")))
        # tokens whose holders are all connected have nothing left to compare
        tokens = rooted.groupBy("token").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.min_by(F.struct("class", "size", "left", "root", "turn"), "turn").alias("hub"))
        tokens = tokens.filter("low <> high")
        if hub < HUBS:
            other = tokens.select("token", "hub.*")
        else:
            rooted = rooted.join(tokens.select("token"), "token", "left_semi")
            other = rooted
        fits = f"a.token = b.token and a.root <> b.root and {100 + percent} * least(a.left, b.left) >= {percent} * (a.size + b.size)"
        if hub == HUBS:
            fits += " and a.class < b.class"
        met = rooted.alias("a").join(other.alias("b"), F.expr(fits)).select("a.class", F.col("b.class").alias("other"), "b.turn")
        if hub < HUBS:
            met = met.groupBy("class").agg(F.min_by("other", "turn").alias("other"))
        pairs = met.select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct()
        both = pairs.join(sets.alias("x"), F.expr("a = x.class")).join(sets.alias("y"), F.expr("b = y.class"))
        both = both.filter("arrays_overlap(x.prefix1, y.prefix1) and arrays_overlap(x.prefix2, y.prefix2)")
        both = both.withColumn("common", F.size(F.array_intersect("x.tokens", "y.tokens")))
        found = cut_lineage(both.filter(f"100 * common >= {percent} * (x.size + y.size - common)").select("a", "b"))
        links = found if links is None else links.union(found)
    return links


def link(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs(doc_id, text)`` as ``(doc_id, text_id, n_shingles, component_id)``.

    A document's set holds its distinct runs of ``width`` words (ASCII white
    space between them, A-Z in lower case); with fewer words, all of them
    are one shingle. Two documents link when their sets' intersection is at
    least ``percent`` of their union. ``component_id`` is the least ``doc_id``
    that links lead to, the document's own included. Null texts and texts without
    words have empty sets and link with nothing. A document without an id can
    link; components without any id get null. ``text_id`` is a hash of the text.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    n = bucket_count(docs)

    def signed(column: pa.Array) -> tuple[np.ndarray, ...]:
        found, text = shingles(column, width)
        first = np.searchsorted(text, np.arange(len(column) + 1))
        return found, text, np.diff(first), per_text(mix(found), first).view(np.int64)

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            _, _, sizes, signature = signed(part.column("text"))
            names = ["doc_id", "id", "text_id", "n_shingles", "class"]
            yield pa.RecordBatch.from_arrays([*map(part.column, names[:3]), pa.array(sizes.astype(np.int64)), pa.array(signature, mask=sizes == 0)], names)

    def post(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found, text, sizes, signature = signed(part.column("text"))
            once = np.zeros(len(sizes), dtype=bool)
            once[np.unique(signature, return_index=True)[1]] = True
            mine = once[text]
            found, text = found[mine], text[mine]
            yield deal_owned(found % np.uint64(n), signature[text], {"values": found}, sizes=sizes[text].astype(np.int32))

    def count(group: pa.Table) -> pa.Table:
        v, o, s = owned(group, ("values",), ("sizes",))
        order = np.lexsort((o, v))
        v, o, s = v[order], o[order], s[order]
        new = run_starts(v, o)
        v, o, s = v[new], o[new], s[new]
        first = np.flatnonzero(run_starts(v))
        holders = np.diff(np.append(first, len(v)))
        holders = np.repeat(holders, holders)
        shared = np.flatnonzero(holders > 1)
        shared = shared[np.argsort(o[shared], kind="stable")]
        v, o, s, holders = v[shared], o[shared], s[shared], holders[shared]
        return pa.Table.from_batches([deal_owned(mix(o.view(np.uint64)) % np.uint64(n), o, {"values": v, "holders": holders}, sizes=s)])

    def gather(group: pa.Table) -> pa.Table:
        v, h, o, s = owned(group, ("values", "holders"), ("sizes",))
        order = np.argsort(o, kind="stable")
        v, o, s, h = v[order], o[order], s[order], h[order]
        cuts = np.append(np.flatnonzero(run_starts(o)), len(o)).tolist()
        out = []
        for a, b in zip(cuts, cuts[1:]):
            own, length = v[a:b], _prefix(v[a:b], int(s[a]), percent)
            if length > 0:
                by = [np.lexsort((own, h[a:b])), np.argsort(own), np.argsort(mix(own.view(np.uint64)))]
                out.append({"class": o[a], "size": s[a], "tokens": own, **{f"prefix{i}": own[order[:length]] for i, order in enumerate(by)}})
        return pa.Table.from_pylist(out, schema)

    lists = ["tokens", "prefix0", "prefix1", "prefix2"]
    schema = pa.schema([("class", pa.int64()), ("size", pa.int64()), *((c, pa.list_(pa.int64())) for c in lists)])
    owners = "owners array<long>, lengths array<int>, sizes array<int>"

    keyed = docs.select("doc_id", order_id().alias("id"), F.xxhash64("text").alias("text_id"), "text")
    classes = cut_lineage(keyed.mapInArrow(classify, "doc_id long, id long, text_id long, n_shingles long, class long"))
    posted = docs.select("text").mapInArrow(post, f"bucket long, values array<long>, {owners}")
    counted = posted.groupBy("bucket").applyInArrow(count, f"bucket long, values array<long>, holders array<long>, {owners}")
    sets = cut_lineage(counted.groupBy("bucket").applyInArrow(gather, "class long, size long, " + ", ".join(f"{c} array<long>" for c in lists)))

    near = sets.select("class", "size", F.size("tokens").alias("shared"), F.posexplode("prefix0").alias("place", "token"))
    near = cut_lineage(near.withColumn("left", F.col("shared") - F.col("place")).drop("place"))
    links = _links(near, sets, percent)
    roots = components(links)
    least = classes.filter("class is not null").groupBy("class").agg(F.min("id").alias("least"))
    named = least.join(roots.withColumnRenamed("node", "class"), "class", "left").select("class", F.coalesce("root", "class").alias("root"), "least")
    ids = named.groupBy("root").agg(F.min("least").alias("component_id"))
    found = classes.join(named.join(ids, "root").select("class", "component_id"), "class", "left")
    component = F.coalesce("component_id", "id")
    return found.select("doc_id", "text_id", "n_shingles", F.when(component < 1 << 62, component).alias("component_id"), component.alias("group"))


def keep_one_of_each(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one document of every component, that of the least ``doc_id``;
    of equal rows, one. Documents without words all stay."""
    linked = link(docs, **options)
    drop, text = free_name(docs, "drop"), free_name(docs, "text_id")
    first = linked.filter("n_shingles > 0").groupBy("group").agg(F.min(F.struct(F.coalesce("doc_id", F.lit(1 << 62)), "text_id")).alias("first"))
    stays = first.select(F.col("first.col1").alias(drop), F.col("first.text_id").alias(text))
    docs = docs.withColumn(drop, F.coalesce("doc_id", F.lit(1 << 62))).withColumn(text, F.xxhash64("text"))
    blank = ~F.coalesce("text", F.lit("")).rlike("[^\\x20\\x09-\\x0D]")
    kept = docs.filter(~blank).join(stays, [drop, text], "left_semi").dropDuplicates([drop, text])
    return kept.unionByName(docs.filter(blank)).drop(drop, text)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    found = link(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_shingles", "component_id")
