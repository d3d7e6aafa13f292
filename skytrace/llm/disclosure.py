"""Personal data: finding it, and the terms around it that give it away.

E-mail, network, card and phone numbers are found by patterns.  Removing them is
not enough where another term in the text always comes with the same person.  A term
*discloses* a protected value when seeing it yields most of the information
that the value itself carries: when their pointwise mutual information over the
corpus reaches ``share`` of the value's information content.  Such terms are
replaced by a general word as well.

Everything is Spark SQL.  Spans count characters, with the end exclusive.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.rows import quoted, stored, undisturbed
from skytrace.sources.tables import read_table

_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"

#: Kinds in the order in which spans with the same start are listed.  The
#: patterns never go back over what they have read, so long runs of letters or
#: digits cost no more than other text.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
TERM = r"[\p{L}\p{N}]{4,}"
#: table of candidate terms that is sent to all tasks, in rows at most
SENT_ROWS = 100_000
SPANS = "array<struct<start:bigint,kind:int,end:bigint,value:string>>"


@dataclass(frozen=True)
class Disclosure:
    """When a term gives a protected value away."""

    #: characters on both sides of a value that are its surroundings
    reach: int = 48
    #: different surroundings that must show the value and the term together
    support: int = 3
    #: share of the value's information that the term must yield
    share: float = 0.9


def valid(kind: str, match: Column) -> Column:
    """The checks that a match of a pattern must pass."""
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return match.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.char_length(digits).between(9, 15)
    return F.lit(True)


def only_valid(kind: str, spans: Column) -> Column:
    return F.filter(spans, lambda span: valid(kind, span["value"]))


def count_of(number: int, spans: str) -> Column:
    return F.size(F.filter(spans, lambda span: span["kind"] == number)).cast("long")


def located(text: Column, pattern: str, found: Column, number: int) -> Column:
    """The matches ``found`` in ``text`` with their places, from the text between them."""
    step = F.zip_with(
        F.slice(F.split(text, pattern, -1), 1, F.size(found)),
        found,
        lambda gap, match: F.struct(F.char_length(gap).cast("long").alias("gap"), match.alias("match")),
    )
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.char_length(item["match"])
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), item["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    return F.when(F.size(found) > 0, F.aggregate(step, none, add)["spans"]).otherwise(F.array().cast(SPANS))


def with_base_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base``: the personal data that the patterns find, in order."""
    body = F.coalesce(F.col(quoted([text])[0]), F.lit(""))
    # matches are a column of their own, so that each pattern runs once to find them
    found = docs.withColumns(
        {f"_{kind}": F.regexp_extract_all(body, F.lit(pattern), F.lit(0)) for kind, pattern in PATTERNS.items()}
    )
    spans = [
        only_valid(kind, located(body, pattern, F.col(f"_{kind}"), number))
        for number, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    return found.withColumn("base", F.array_sort(F.concat(*spans))).drop(*(f"_{kind}" for kind in PATTERNS))


def mentions(docs: DataFrame, text: str, reach: int) -> DataFrame:
    """One row per text and protected value in it: text key, value and a hash of its surroundings."""
    body = quoted([text])[0]
    first = F.element_at("base", F.array_position("values", F.col("value")).cast("int"))
    return (
        docs.where(F.size("base") > 0)
        .select("_text", body, "base", F.transform("base", lambda span: F.lower(span["value"])).alias("values"))
        .select("*", F.explode(F.array_distinct("values")).alias("value"))
        .withColumn("at", first)
        .withColumn("low", F.greatest(F.col("at.start") - reach, F.lit(0)))
        .select(
            "_text",
            "value",
            F.xxhash64(
                F.substring(body, (F.col("low") + 1).cast("int"), (F.col("at.start") - F.col("low")).cast("int")),
                F.substring(body, (F.col("at.end") + 1).cast("int"), F.lit(reach)),
            ).alias("place"),
        )
        .groupBy("_text", "value")
        .agg(F.min("place").alias("place"))
    )


def terms_of(text: str) -> Column:
    """The different terms of a text, in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.lower(F.col(quoted([text])[0])), F.lit(TERM), F.lit(0)))


def disclosing_terms(docs: DataFrame, text: str, how: Disclosure) -> DataFrame | None:
    """Per text key, the ``terms`` in the text that give away a value in it; None if there are none.

    All counts are of different texts: each of ``copies`` equal ones adds its share.
    """
    found = stored(mentions(with_base_spans(docs, text), text, how.reach))
    values = stored(
        found.groupBy("value")
        .agg(F.count("*").alias("value_count"), F.count_distinct("place").alias("places"))
        .where(F.col("places") >= how.support)
        .select("value", "value_count")
    )
    if values.isEmpty():
        return None
    copies = stored(docs.groupBy("_text").agg(F.count("*").alias("copies")).where("copies > 1"))
    total = docs.count() - (copies.agg(F.sum(F.col("copies") - 1)).first()[0] or 0)
    share = F.sum(1 / F.coalesce("copies", F.lit(1)))
    held = stored(found.join(values, "value").select("_text", "value", "place"))
    inside = docs.select("_text", quoted([text])[0]).join(held, "_text").select(
        "_text", "value", "place", F.explode(terms_of(text)).alias("term")
    )
    both = stored(
        inside.join(copies, "_text", "left")
        .groupBy("value", "term")
        .agg(F.round(share).alias("together"), F.count_distinct("place").alias("places"))
        .where(F.col("places") >= how.support)
    )
    terms = both.select("term").distinct()
    words = docs.select("_text", quoted([text])[0]).join(copies, "_text", "left").select("copies", F.explode(terms_of(text)).alias("term"))
    if terms.count() <= SENT_ROWS:
        words = words.join(F.broadcast(terms), "term")
    # beyond that size the words are counted before they meet the terms
    counts = words.groupBy("term").agg(F.round(share).alias("term_count"))
    information = F.log2(F.lit(float(total)) / F.col("value_count"))
    mutual = F.log2(F.col("together") * float(total) / (F.col("value_count") * F.col("term_count")))
    pairs = stored(
        both.join(counts, "term").join(values, "value")
        .where((information > 0) & (mutual >= how.share * information))
        .select("value", "term")
    )
    if pairs.isEmpty():
        return None
    return stored(inside.join(pairs, ["value", "term"]).groupBy("_text").agg(F.collect_set("term").alias("terms")))


def places_of(text: Column, terms: Column) -> Column:
    """Spans of all places of the ``terms`` in the text."""
    found = F.regexp_extract_all(text, F.lit(TERM), F.lit(0))
    step = F.zip_with(
        F.slice(F.split(text, TERM, -1), 1, F.size(found)),
        found,
        lambda gap, match: F.struct(F.char_length(gap).cast("long").alias("gap"), match.alias("match")),
    )
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, item: Column) -> Column:
        start = state["at"] + item["gap"]
        end = start + F.char_length(item["match"])
        value = F.lower(item["match"])
        span = F.struct(start.alias("start"), F.lit(len(PATTERNS)).alias("kind"), end.alias("end"), value.alias("value"))
        spans = F.when(F.array_contains(terms, value), F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.when(terms.isNotNull(), F.aggregate(step, none, add)["spans"]).otherwise(F.array().cast(SPANS))


def find_personal_data(docs: DataFrame, text: str = "text", how: Disclosure | None = None) -> DataFrame:
    """All columns of ``docs`` plus ``base`` and ``spans``, both in order.

    Spans have ``start``, ``kind`` (a number in the order of ``PATTERNS``; one
    more for disclosing terms), ``end`` and ``value``.  ``spans`` holds the base
    spans and every place of the terms that disclose one of them, wherever in
    the text they stand.  A null text has none.  Copies of a text give equal
    results and count as one when terms are weighed.
    """
    how = how or Disclosure()
    keyed = docs.withColumn("_text", F.xxhash64(*quoted([text])))
    terms = disclosing_terms(keyed, text, how)
    marked = with_base_spans(keyed, text)
    if terms is None:
        return marked.withColumn("spans", F.col("base")).drop("_text")
    # a term can lie inside another protected value, which is removed anyway
    free = F.filter(
        places_of(F.col(quoted([text])[0]), F.col("_terms")),
        lambda term: ~F.exists("base", lambda b: (b["start"] < term["end"]) & (term["start"] < b["end"])),
    )
    joined = marked.join(terms.withColumnRenamed("terms", "_terms"), "_text", "left")
    return joined.withColumn("spans", F.array_sort(F.concat("base", free))).drop("_text", "_terms")


def sanitise(docs: DataFrame, text: str = "text", how: Disclosure | None = None) -> DataFrame:
    """``docs`` with personal data and disclosing terms replaced by general words, same columns."""
    return undisturbed(docs, text, lambda plain: with_general_words(plain, how))


def with_general_words(docs: DataFrame, how: Disclosure | None) -> DataFrame:
    found = find_personal_data(docs, "text", how)
    words = F.array(*(F.lit(f"[{kind.upper()}]") for kind in PATTERNS), F.lit("[TERM]"))
    body = F.col("text")
    none = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(body, (state["at"] + 1).cast("int"), F.greatest(span["start"] - state["at"], F.lit(0)).cast("int"))
        # of spans that overlap, the first names the gap
        word = F.when(span["start"] >= state["at"], words[span["kind"]]).otherwise("")
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], F.array(gap, word)).alias("parts")
        )

    cut = F.aggregate("spans", none, step)
    rest = F.substring(body, (cut["at"] + 1).cast("int"), F.char_length(body))
    clean = F.when(F.size("spans") > 0, F.concat(F.array_join(cut["parts"], ""), rest)).otherwise(body)
    return found.withColumn("text", clean)


def listed(spans: str) -> Column:
    """Spans as text, kind:start:end joined by commas."""
    names = F.array(*(F.lit(kind) for kind in (*PATTERNS, "term")))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        *(count_of(number, "base").alias(f"n_{kind}") for number, kind in enumerate(PATTERNS)),
        F.sha2(listed("base"), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )
