"""Personal data in texts, by fixed forms and by the words around them.

Addresses, card and phone numbers of a plain form are found anywhere.  They then
serve as seeds: the words next to them become patterns, and each pattern is
scored by how purely it stands beside one kind.  Identifiers of another form
(a phone number without its country, a mistyped card number, a mailbox on an
inner host, a longer network address) that good patterns point to are taken as
well, and teach further patterns in the next round.

All steps are DataFrame operations.  Texts are read once for the spans and once
for their keys; what is exchanged are spans with the few characters around them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tokenferry.llm.rows import named, read, row_key, sent_if_small, staged

KINDS = ("email", "ip", "card", "phone")

#: The plain forms.  Each is tried once per run of its characters, and repeated
#: groups give nothing back, so long runs take neither long nor a deep stack.
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
#: A character that every match of a form has.
MARKS = {"email": "@", "ip": ".", "phone": "+"}

#: Anything else that may identify somebody: a mailbox with any host, seven or more
#: digits with short gaps, groups of hexadecimal digits between colons.
LOOSE = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
    r"|(?<![0-9][ ().:/-]{0,2})(?<![A-Za-z_])[0-9](?:[ ().:/-]{0,2}[0-9]){6,}+(?![A-Za-z0-9_])"
    r"|(?<![0-9A-Za-z:])[0-9A-Fa-f]{0,4}+(?::[0-9A-Fa-f]{0,4}+){3,7}+(?![0-9A-Za-z:])"
)
#: Characters kept on each side of a span.
AROUND = 60
#: Rounds of learning; different known identifiers that a pattern needs; the share
#: of one kind beside it; and the belief from which an identifier is taken.
ROUNDS, SUPPORT, PURITY, BELIEF = 3, 5, 0.6, 0.75

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: Column, value: Column) -> Column:
    """Whether a match of a plain form is what it looks like."""
    n = F.length(_digits(value))
    return (
        F.when(kind == "email", True)
        .when(kind == "ip", value.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"))
        .when(kind == "card", n.between(12, 19) & F.call_function("luhn_check", _digits(value)))
        .when(kind == "phone", n.between(9, 15))
        .otherwise(False)
    )


def _possible(value: Column) -> Column:
    """The kinds that an identifier of another form may be."""
    n, number = F.length(_digits(value)), ~value.rlike("[A-Za-z@]")
    fits = {"email": value.contains("@"), "ip": value.rlike("^[0-9A-Fa-f:]*[0-9A-Fa-f][0-9A-Fa-f:]*$") & value.contains(":"), "card": number & n.between(12, 19), "phone": number & n.between(7, 15)}
    return F.array_compact(F.array(*[F.when(fits[k], F.lit(k)) for k in KINDS]))


def _matches(text: Column, kind: str, form: str) -> Column:
    """The matches of a form with what stands before them; one more entry holds
    the rest of the text."""
    pieces = F.transform(
        F.split(text, form, -1),
        lambda p: F.struct(F.length(p).alias("gap"), F.right(p, F.lit(AROUND)).alias("left"), F.left(p, F.lit(AROUND)).alias("head")),
    )
    both = F.arrays_zip(pieces.alias("piece"), F.regexp_extract_all(text, F.lit(form), F.lit(0)).alias("value"))
    numbered = F.transform(both, lambda z, i: F.struct(F.lit(kind).alias("kind"), i.alias("i"), z["piece"]["gap"].alias("gap"), z["piece"]["left"].alias("left"), z["piece"]["head"].alias("head"), z["value"].alias("value")))
    found = F.filter(numbered, lambda m: (m["i"] > 0) | m["value"].isNotNull())
    return F.when(text.contains(MARKS[kind]), found) if kind in MARKS else found


def mentions(texts: DataFrame) -> DataFrame:
    """Spans of all forms in ``texts(id, t, text)``: ``kind`` (null for other forms),
    ``start`` and ``end`` in code points, ``value``, and the characters around."""
    text = F.col("text")
    forms = [F.coalesce(_matches(text, k, f), F.array()) for k, f in [*FORMS.items(), ("other", LOOSE)]]
    rows = texts.select("id", "t", F.inline(F.concat(*forms))).repartition("id", "t").dropDuplicates(["id", "t", "kind", "i"])
    order = Window.partitionBy("id", "t", "kind").orderBy("i")
    size = F.coalesce(F.length("value"), F.lit(0))
    end = F.sum(F.col("gap") + size).over(order)
    placed = rows.select("id", "t", "kind", "value", "left", F.lead("head").over(order).alias("right"), (end - size).alias("start"), end.alias("end"))
    kind = F.when(F.col("kind") != "other", F.col("kind"))
    placed = placed.where(F.col("value").isNotNull()).withColumn("kind", kind).where(F.col("kind").isNull() | _valid(F.col("kind"), F.col("value")))
    by_start = Window.partitionBy("id", "t").orderBy("start", "kind")
    known = F.col("kind").isNotNull()
    before = F.max(F.when(known, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    after = F.lead(F.when(known, F.col("start")), 1).over(by_start)
    # What comes next by start is either known, or another loose span, which overlaps nothing.
    placed = placed.withColumn("before", before).withColumn("after", after)
    free = (F.coalesce("before", F.lit(0)) <= F.col("start")) & (F.coalesce("after", F.col("end")) >= F.col("end"))
    return placed.where(known | free).drop("before", "after")


def patterns(left: Column, right: Column) -> Column:
    """The two words before a span, and the words on both sides of it."""
    words = F.split(F.trim(F.regexp_replace(F.lower(left), r"\s+", " ")), " ")
    last, second = F.element_at(words, -1), F.coalesce(F.try_element_at(words, F.lit(-2)), F.lit(""))
    following = F.element_at(F.split(F.trim(F.regexp_replace(F.lower(right), r"\s+", " ")), " "), 1)
    return F.array(F.concat(second, F.lit(" "), last, F.lit(" _")), F.concat(last, F.lit(" _ "), following))


def discovered(found: DataFrame) -> DataFrame:
    """``value`` and ``kind`` of the identifiers of other forms that patterns point to.

    A pattern is believed as far as the identifiers beside it are known to be of
    one kind; those not known yet count against it.  An identifier is believed
    unless all patterns beside it are wrong.
    """
    value = F.lower("value").alias("value")
    links = found.select(F.explode(patterns(F.col("left"), F.col("right"))).alias("pattern"), value, "kind")
    links = staged(links.distinct().withColumn("possible", F.when(F.col("kind").isNull(), _possible(F.col("value")))), "pattern-links")
    learned = found.sparkSession.createDataFrame([], "value string, learned string")
    known = 0
    for _ in range(ROUNDS):
        labelled = links.join(sent_if_small(learned), "value", "left").withColumn("label", F.coalesce("kind", "learned"))
        counts = [F.count_if(F.col("label") == k).alias(k) for k in KINDS]
        beside = labelled.groupBy("pattern").agg(F.count("*").alias("n"), *counts)
        best = F.greatest(*[F.struct(F.col(k).alias("hits"), F.lit(k).alias("kind")) for k in KINDS])
        scored = beside.select("pattern", "n", best.alias("best")).where((F.col("best.hits") >= SUPPORT) & (F.col("best.hits") >= PURITY * F.col("n")))
        good = scored.select("pattern", F.col("best.kind").alias("learned"), (F.col("best.hits") / (F.col("n") + 1)).alias("share"))
        pointed = links.where("kind is null").join(sent_if_small(staged(good, "patterns")), "pattern").where(F.array_contains("possible", F.col("learned")))
        belief = (1 - F.exp(F.sum(F.log(1 - F.col("share"))))).alias("belief")
        believed = pointed.groupBy("value", "learned").agg(belief).where(F.col("belief") >= BELIEF)
        learned = staged(believed.groupBy("value").agg(F.max_by("learned", F.struct("belief", "learned")).alias("learned")), "identifiers")
        before, known = known, learned.count()
        if known == before:
            break
    return learned.select("value", F.col("learned").alias("kind"))


def personal_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``spans(start, kind_no, kind, end, plain)`` of each row, in order.

    Positions are code points, the end exclusive; ``plain`` tells spans found by
    form from those found by context.  A null text is an empty one and has no
    spans; repeated rows and rows without an id each get theirs.
    """
    text = F.coalesce(named(text_col).cast("string"), F.lit(""))
    keyed = docs.select(named(id_col).cast("long").alias("doc_id"), row_key(id_col, text_col).alias("key"), text.alias("text"))
    found = staged(mentions(keyed.select("key.*", "text")), "personal-data")
    new = discovered(found).withColumnRenamed("value", "low")
    others = found.where("kind is null").drop("kind").join(sent_if_small(new), F.lower("value") == F.col("low"))
    columns = ["id", "t", "kind", "start", "end"]
    spans = found.where("kind is not null").select(*columns, F.lit(True).alias("plain")).union(others.select(*columns, F.lit(False)))
    number = reduce(lambda c, k: c.when(F.col("kind") == k[1], k[0]), enumerate(KINDS), F.when(F.lit(False), -1))
    span = F.struct("start", number.alias("kind_no"), "kind", "end", "plain")
    by_text = spans.groupBy("id", "t").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    return keyed.select("doc_id", "key.*").join(by_text, ["id", "t"], "left").select("doc_id", F.coalesce("spans", F.array()).alias("spans"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in all documents: counts by kind and a digest of the spans
    found by form, and all spans."""
    found = personal_spans(read(spark, sf_dir, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
