"""Benchmark decontamination with a distributed positional index.

The training texts' words are indexed as postings (word, document, position),
but only those words that some test phrase is looked up by: of each window of
benchmark words, its rarest ones by their counts in the training texts.  Their
postings, shifted by the word's place in the window, meet at one start where
the window may stand.  Each start found so is then compared word by word with
the document, which turns these proximity matches into exact phrases.  All of
it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenferry.llm.rows import named, read, row_key, sent_if_small, staged

WINDOW_WORDS = 13
LOOKUP_WORDS = 3
#: A document is contaminated if test passages cover at least one in this many words.
SHARE = 20


_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def words(text: Column) -> Column:
    """Words, runs of ASCII letters and digits and all characters above ASCII,
    with A to Z in lower case."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.array_remove(F.split(lower, _BETWEEN_WORDS), "")


def search_case(text: Column) -> Column:
    """Every alphabet in lower case, the same for a word alone as for one in a
    text: the lower case of a Greek capital sigma depends on what is beside it."""
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def search_words(text: Column) -> Column:
    """The same words for searching, made in half the time: every alphabet is in
    lower case, and a text that begins or ends between words has an empty word there."""
    return F.split(search_case(text), _BETWEEN_WORDS)


def word_count(searched: Column) -> Column:
    """How many words there are among ``search_words``."""
    n = F.size(searched)
    return n - (searched[0] == "").cast("int") - ((n > 1) & (F.element_at(searched, -1) == "")).cast("int")


def test_windows(tests: DataFrame, id_col: str = "item_id", text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """``window`` (its number), ``phrase`` (its words) and ``items`` (the tests
    that hold it) of each distinct window; a shorter test is one window."""
    w, n = F.col("words"), F.greatest(F.size("words") - window_words + 1, F.lit(1))
    found = (
        tests.select(named(id_col).cast("string").alias("item"), words(F.coalesce(named(text_col).cast("string"), F.lit(""))).alias("words"))
        .where(F.size("words") > 0)
        .select("item", F.explode(F.transform(F.sequence(F.lit(1), n), lambda i: F.slice(w, i, window_words))).alias("phrase"))
    )
    grouped = found.groupBy("phrase").agg(F.collect_set("item").alias("items"))
    return grouped.select(F.monotonically_increasing_id().alias("window"), "phrase", "items")


def lookup_terms(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``window``, ``word`` and ``place`` of the rarest words of each window,
    by their counts in ``texts(key, words)``; a repeated word counts once."""
    terms = windows.select("window", F.posexplode(F.transform("phrase", search_case)).alias("place", "word"))
    vocabulary = sent_if_small(terms.select("word").distinct())
    # Outer generators: plain ones make Spark split every text once more to skip empty ones.
    counts = texts.select(F.explode_outer("words").alias("word")).join(vocabulary, "word").groupBy("word").count()
    rarest = Window.partitionBy("window").orderBy(F.coalesce("count", F.lit(0)), "word")
    once = terms.groupBy("window", "word").agg(F.min("place").alias("place"))
    return once.join(counts, "word", "left").withColumn("r", F.row_number().over(rarest)).where(F.col("r") <= LOOKUP_WORDS).select("window", "word", "place")


def phrase_starts(texts: DataFrame, windows: DataFrame) -> DataFrame:
    """``key``, ``start`` and ``window`` wherever the rarest words of a window
    stand in a document at the distances they have in the window."""
    lookup = staged(lookup_terms(texts, windows), "lookup-terms")
    wanted = lookup.groupBy("word").agg(F.collect_list(F.struct("window", "place")).alias("uses"))
    postings = texts.select("key", F.posexplode_outer("words").alias("position", "word")).join(sent_if_small(wanted), "word")
    shifted = postings.select("key", "position", F.inline("uses")).select("key", (F.col("position") - F.col("place")).alias("start"), "window")
    needed = lookup.groupBy("window").agg(F.count("*").alias("needed"))
    met = shifted.where("start >= 0").groupBy("key", "start", "window").agg(F.count("*").alias("met"))
    return met.join(sent_if_small(needed), "window").where("met >= needed").select("key", "start", "window")


def _judged(docs: DataFrame, tests: DataFrame, id_col: str, text_col: str, window_words: int = WINDOW_WORDS) -> DataFrame:
    """What ``decontaminate`` returns, with the ``key`` of each row."""
    windows = staged(test_windows(tests, text_col="text", window_words=window_words), "test-windows")
    keyed = docs.select(named(id_col).cast("long").alias("doc_id"), F.coalesce(named(text_col).cast("string"), F.lit("")).alias("text"))
    texts = keyed.select("doc_id", row_key().alias("key"), "text")
    starts = staged(phrase_starts(texts.select("key", search_words(F.col("text")).alias("words")), windows), "phrase-starts")
    suspects = texts.join(sent_if_small(starts.select("key").distinct()), "key", "left_semi").dropDuplicates(["key"])
    places = starts.join(sent_if_small(windows), "window").groupBy("key").agg(F.collect_set(F.struct("start", "phrase", "items")).alias("starts"))
    true = F.filter("starts", lambda s: (s["start"] >= 0) & (F.slice("words", F.greatest(s["start"] + 1, F.lit(1)), F.size(s["phrase"])) == s["phrase"]))
    led = (search_words(F.col("text"))[0] == "").cast("int")  # searching counted an empty word before the first
    located = F.transform("starts", lambda s: s.withField("start", s["start"] - F.col("led")))
    checked = suspects.join(places, "key").withColumns({"words": words(F.col("text")), "led": led}).withColumn("starts", located).select("key", F.array_sort(true).alias("found"))
    # Starts come in ascending order, so each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        "found", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda acc, s: F.struct(
            (acc["hit"] + F.greatest(F.lit(0), s["start"] + F.size(s["phrase"]) - F.greatest(acc["end"], s["start"]))).alias("hit"),
            F.greatest(acc["end"], s["start"] + F.size(s["phrase"])).alias("end"),
        ),
        lambda acc: acc["hit"],
    )
    items = F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda s: s["items"]))))
    hits = checked.select("key", covered.cast("long").alias("n_hit"), items.alias("items"))
    found = texts.select("doc_id", "key", word_count(search_words(F.col("text"))).cast("long").alias("n_words")).join(hits, "key", "left")
    found = found.select("key", "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))
    return found.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * SHARE >= F.col("n_words")))


def decontaminate(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``n_hit`` (words inside an occurring
    window), ``items`` (the tests these windows come from) and ``contaminated``.

    Null and empty texts have no words and no hits; null and empty tests match
    nothing.  Repeated rows each get their own result, as do rows with null ids.
    """
    return _judged(docs, tests, id_col, text_col, window_words).drop("key")


def benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark passages in all documents."""
    found = decontaminate(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def clean_documents(docs: DataFrame, tests: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the contaminated ones; texts that share an id, or have
    none, are judged each."""
    bad = _judged(docs, tests, id_col, text_col).where("contaminated").select(F.col("key").alias("__bad")).distinct()
    return docs.join(bad, row_key(id_col, text_col) == F.col("__bad"), "left_anti")
