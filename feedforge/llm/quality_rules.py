"""Quality rules: drop documents whose make-up is unlike their language's.

Two histograms describe a document: its characters by class, and how often
each of its language's most common words occurs. The same histograms over all
documents of the language are the reference. A document far from either one,
by Jensen-Shannon distance, is a menu, a table, shouting, markup or noise
rather than prose. A short text has too few words for a fair histogram, so a
guard leaves it to the counting rules: too few words, or too many repeated
passages. Everything is a Spark expression; texts never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .flat import free_name

#: words of the repeated passages that count, and the limits of the counting rules
WINDOW, LEAST_WORDS, MOST_REPEATED_PERCENT = 8, 20, 30
#: bits that the place of a word takes; no text has more words than they count
PLACE_BITS = 28
#: the common words of a language, and the bytes that such a word has at most
COMMON_WORDS, COMMON_WORD_BYTES = 16, 32
#: a language with at least this share of all documents has a reference of its own
LEAST_SHARE = 0.01
#: words that a text needs for its histograms to count, and the largest distances of prose
GUARD_WORDS, FARTHEST_CHARACTERS, FARTHEST_WORDS = 50, 0.2, 0.4

SPACE, SPACES = " \t\n\x0b\f\r", "\\x09-\\x0D\\x20"
#: classes of characters; a to z and all others are two more
CLASSES = ["A-Z", "0-9", ".,;:!?'\"()\\-", "\\x80-\\x{10FFFF}", SPACES]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is evaluated once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(numbers: Column, kind: str = "long") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(kind), lambda a, x: a + x)


def words(text: Column) -> Column:
    """The text's runs of anything but ASCII white space."""
    trimmed = F.btrim(text, F.lit(SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{SPACES}]+"))


def run_hashes(w: Column) -> Column:
    """A hash of each run of ``WINDOW`` words: first of single words, then of twice as many, and so on."""

    def doubled(length: int) -> Callable[[Column], Column]:
        first = lambda h: F.slice(h, 1, F.greatest(F.size(h) - length, F.lit(0)))
        return lambda h: F.zip_with(first(h), F.slice(h, length + 1, F.size(h)), lambda a, b: F.xxhash64(a, b))

    hashes, length = F.transform(w, lambda x: F.xxhash64(x)), 1
    while length < WINDOW:
        hashes, length = _let(hashes, doubled(length)), 2 * length
    return hashes


def _with_equal_neighbour(rows: Column, key: Callable[[Column], Column]) -> Column:
    """Those of the sorted ``rows`` whose ``key`` another one has too."""
    return F.filter(rows, lambda r, i: key(r).eqNullSafe(key(F.get(rows, i - 1))) | key(r).eqNullSafe(key(F.get(rows, i + 1))))


def repeated_words(w: Column) -> Column:
    """How many words lie in runs of ``WINDOW`` words that the text holds twice or more.

    A run's hash and place share one number, so that sorting brings equal runs together.
    Only runs that agree in the hash are compared as words; most texts have none."""

    def covered(hashes: Column) -> Column:
        rows = F.sort_array(F.transform(hashes, lambda h, i: F.shiftleft(h, PLACE_BITS).bitwiseOR(i.cast("long"))))
        alike = _let(rows, lambda r: _with_equal_neighbour(r, lambda x: F.shiftright(x, PLACE_BITS)))
        at = lambda x: x.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")
        spelled = F.sort_array(F.transform(alike, lambda r: F.struct(F.slice(w, at(r) + 1, WINDOW).alias("run"), at(r).alias("at"))))
        places = F.sort_array(F.transform(_let(spelled, lambda r: _with_equal_neighbour(r, lambda x: x["run"])), lambda r: r["at"]))
        step = lambda p: lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get(p, i + 1) - x, F.lit(WINDOW))).cast("long")
        return _let(places, lambda p: _total(F.transform(p, step(p))))

    return _let(run_hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0).cast("long")).otherwise(covered(h)))


def _count(text: Column, characters: str) -> Column:
    """How many characters of a class the text has."""
    return (F.length(text) - F.length(F.regexp_replace(text, f"[{characters}]+", ""))).cast("long")


def without_lower(text: Column) -> Column:
    """The text without a to z: the part that the other classes are counted in."""
    return F.regexp_replace(text, "[a-z]+", "")


def character_counts(text: Column, rest: Column) -> Column:
    """Characters of each class: a to z, those of ``CLASSES``, and others."""
    known = F.array((F.length(text) - F.length(rest)).cast("long"), *[_count(rest, c) for c in CLASSES])
    return _let(known, lambda n: F.concat(n, F.array(F.length(text) - _total(n))))


def common_word_counts(text: Column, n_words: Column, common: Column) -> Column:
    """How often each word of ``common`` occurs, whatever its case, and all others together."""
    apart = F.concat(F.lit(" "), F.regexp_replace(F.lower(text), f"[{SPACES}]+", "  "), F.lit(" "))

    def each(s: Column) -> Column:
        left = lambda c: F.octet_length(F.replace(s, F.concat(F.lit(" "), c, F.lit(" ")), F.lit("")))
        return F.transform(common, lambda c: ((F.octet_length(s) - left(c)) / (F.octet_length(c) + 2)).cast("long"))

    return _let(_let(apart, each), lambda n: F.concat(n, F.array(n_words - _total(n))))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two arrays of counts; null if one of them is all zeros."""
    part = lambda x: F.when(x > 0, x * F.log2(x)).otherwise(0.0)

    def between(d: Column) -> Column:
        term = lambda a, b: (part(a / d["n"]) + part(b / d["m"])) / 2 - part((a / d["n"] + b / d["m"]) / 2)
        return F.when((d["n"] > 0) & (d["m"] > 0), F.sqrt(F.greatest(F.lit(0.0), _total(F.zip_with(d["p"], d["q"], term), "double"))))

    sums = lambda d: F.struct(d["p"].alias("p"), d["q"].alias("q"), _total(d["p"]).alias("n"), _total(d["q"]).alias("m"))
    return _let(_let(F.struct(p.alias("p"), q.alias("q")), sums), between)


def references(docs: DataFrame, text: str = "text", language: str = "lang") -> tuple[Column, DataFrame]:
    """The group whose reference a document is held against, and each group's
    ``(group, characters, common, counts)``.

    Languages with ``LEAST_SHARE`` of the documents are groups of their own, so there
    are 100 at most; all others, and documents without a language, form one more."""
    total = docs.count()
    main = [r[0] for r in docs.groupBy(language).count().filter((F.col("count") >= LEAST_SHARE * total) & (F.col(language) != "")).collect()]
    group = F.when(F.col(language).isin(main), F.col(language)).otherwise("")
    rows = docs.select(group.alias("group"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = rows.select("group", "text", without_lower(F.col("text")).alias("rest")).select("group", character_counts(F.col("text"), F.col("rest")).alias("n"))
    characters = counts.groupBy("group").agg(F.array(*[F.sum(F.get("n", F.lit(i))) for i in range(len(CLASSES) + 2)]).alias("characters"))
    found = rows.select("group", F.explode(words(F.lower("text"))).alias("word")).groupBy("group", "word").count()
    short = F.octet_length("word") <= COMMON_WORD_BYTES
    best = Window.partitionBy("group").orderBy(short.desc(), F.desc("count"), "word")
    top = found.withColumn("rank", F.row_number().over(best)).filter((F.col("rank") <= COMMON_WORDS) & short)
    common = top.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("rank", "word", "count"))).alias("top"))
    size = found.groupBy("group").agg(F.sum("count").alias("size"))
    all_counts = F.concat("top.count", F.array(F.col("size") - _total(F.col("top.count"))))
    return group, characters.join(common, "group").join(size, "group").select("group", "characters", F.col("top.word").alias("common"), all_counts.alias("counts"))


def judge(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """``docs`` with the counts, distances and verdict of the rules.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``character_distance``, ``word_distance``, ``base_failed`` and ``kept``, in place of columns
    of these names. A null text counts as empty: it has no words, fails, and has null
    distances. Equal rows get equal results. A distance that is null rejects nothing.
    """
    group, known = references(docs, text, language)
    ref, w, t, rest = (free_name(docs, n) for n in ("_reference", "_words", "_text", "_rest"))
    key = ref + "_group"
    known = known.select(F.col("group").alias(key), F.struct("characters", "common", "counts").alias(ref))
    rows = docs.withColumn(t, F.coalesce(F.col(text), F.lit(""))).join(F.broadcast(known), group == F.col(key), "left").drop(key)
    rows = rows.select("*", words(F.col(t)).alias(w), without_lower(F.col(t)).alias(rest))
    lines = F.filter(F.split(t, "\n", -1), lambda x: F.btrim(x, F.lit(SPACE)) != "")
    n_words = F.size(w).cast("long")
    out = {
        "n_words": n_words,
        "word_chars": F.length(t) - _count(F.col(rest), SPACES),
        "n_symbols": _count(F.col(rest), "#*$%&|<>"),
        "n_dup_lines": _let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
        "n_repeat_words": repeated_words(F.col(w)),
        "character_distance": distance(character_counts(F.col(t), F.col(rest)), F.col(ref)["characters"]),
        "word_distance": distance(common_word_counts(F.col(t), n_words, F.col(ref)["common"]), F.col(ref)["counts"]),
    }
    kept = [c for c in docs.columns if c.lower() not in {*out, "base_failed", "kept"}]
    judged = rows.select(*kept, *[c.alias(n) for n, c in out.items()])
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    far = (F.col("character_distance") > FARTHEST_CHARACTERS) | (F.col("word_distance") > FARTHEST_WORDS)
    unlike = (F.col("n_words") >= GUARD_WORDS) & F.coalesce(far, F.lit(False))
    return judged.select("*", failed.alias("base_failed"), (~failed & ~unlike).alias("kept"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules for every document."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")).drop("text", "lang")
