"""Ranked lexical search of a set of queries over all documents, with exact whole-number scores.

Terms are partitioned among owners by how many documents hold them, the rarest
first.  Queries travel in bundles from owner to owner, once per shard of documents,
and carry a sparse table of the scores so far; each owner adds the contributions of
its terms.  The last one has the most frequent terms, which nearly all documents
hold.  It picks the best documents at once, so the many small scores never travel.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F

from skytrace.llm.near_duplicates import passes, sieve
from skytrace.llm.rows import quoted, stored
from skytrace.llm.textbytes import PLAIN_WORDS, Texts, slices
from skytrace.settings import ship_code
from skytrace.sources.tables import read_table

BEST = 10
#: a term's owner is the number of these shares of all documents that it reaches
OWNERS = (1 / 64, 1 / 8)
#: queries that travel together
BUNDLE = 1024
#: bytes of text in a shard of documents
SHARD_BYTES = 4 << 20
#: shards that share one copy of a bundle when it sets off
LANE = 256
#: bits of the hashes that number a shard within its task
SHARD_BITS = 33
SCALE = 1_000_000_000
#: how much a document's length counts, in hundredths
LENGTH_SHARE = 75
NULL_ID = np.iinfo(np.int64).max


def counted_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and number of its occurrences for each different term; and the terms of each text."""
    words = texts.lowered().words(PLAIN_WORDS)
    order = np.argsort(words.hash)
    order = order[np.argsort(words.text[order], kind="stable")]
    text, term = words.text[order], words.hash[order]
    new = np.ones(len(term) + 1, dtype=bool)
    new[1:-1] = (term[1:] != term[:-1]) | (text[1:] != text[:-1])
    firsts = np.flatnonzero(new)
    return text[firsts[:-1]], term[firsts[:-1]].view(np.int64), np.diff(firsts), np.diff(words.first)


def query_terms(queries: DataFrame, query_id: str, text: str) -> DataFrame:
    """How often each query has each term."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in slices(batch.column(1)):
                query, term, times, _ = counted_terms(texts)
                names = batch.column(0).slice(low, high - low).take(pa.array(query))
                yield pa.RecordBatch.from_arrays([names, pa.array(term), pa.array(times)], names=["query", "term", "times"])

    rows = queries.select(F.col(quoted([query_id])[0]).cast("long").alias("query"), F.col(quoted([text])[0]).alias("text"))
    terms = rows.distinct().mapInArrow(found, "query bigint, term bigint, times bigint")
    return terms.groupBy("query", "term").agg(F.sum("times").alias("times"))


SHARDS = (
    "shard bigint, docs bigint, total bigint, ids array<bigint>, lengths array<bigint>, "
    "doc array<int>, term array<bigint>, times array<int>"
)


def shards_of(docs: DataFrame, doc_id: str, text: str, bits: object, shard_bytes: int) -> DataFrame:
    """Documents by shard: how many have terms and how many terms these are, and where query terms occur."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        number = TaskContext.get().partitionId() << SHARD_BITS
        for batch in batches:
            for low, high, texts in slices(batch.column(1), shard_bytes):
                doc, term, times, lengths = counted_terms(texts)
                asked = passes(bits.value, term)
                ids = batch.column(0).slice(low, high - low).fill_null(NULL_ID)
                row = {
                    "shard": number,
                    "docs": int((lengths > 0).sum()),
                    "total": int(lengths.sum()),
                    "ids": ids.to_numpy(),
                    "lengths": lengths,
                    "doc": doc[asked].astype(np.int32),
                    "term": term[asked],
                    "times": times[asked].astype(np.int32),
                }
                number += 1
                yield pa.RecordBatch.from_pydict({name: [value] for name, value in row.items()})

    rows = docs.select(F.col(quoted([doc_id])[0]).cast("long"), F.col(quoted([text])[0]))
    return rows.mapInArrow(indexed, SHARDS)


def holders(shards: DataFrame) -> DataFrame:
    """How many documents hold each term; each batch of shards is counted before it travels."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term, docs = np.unique(batch.column(0).flatten().to_numpy(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(term), pa.array(docs)], names=["term", "docs"])

    counts = shards.select("term").mapInArrow(counted, "term bigint, docs bigint")
    return counts.groupBy("term").agg(F.sum("docs").alias("docs"))


def owner_of(term: np.ndarray, bits: tuple[np.ndarray, ...]) -> np.ndarray:
    """The owner of each term.  By chance a few belong to a later one than their number says."""
    owner = np.zeros(len(term), np.int64)
    for number, table in enumerate(bits, 1):
        owner[passes(table, term)] = number
    return owner


def shares_of(shards: DataFrame, owner: int, bits: object, docs: int, total: int) -> DataFrame:
    """The occurrences of one owner's terms, with the share of a term's weight that each document gets."""

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                lengths, doc, term, times = (batch.column(n)[row].values.to_numpy() for n in range(1, 5))
                own = owner_of(term, bits.value) == owner
                doc, times = doc[own], times[own].astype(np.int64)
                # whole numbers of any size, as length times documents can pass 64 bits
                norm = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * n * docs // total for n in lengths.tolist()], np.int64)
                yield pa.RecordBatch.from_pydict(
                    {
                        "shard": batch.column(0).slice(row, 1),
                        "ids": batch.column("ids").slice(row, 1),
                        "doc": [doc],
                        "term": [term[own]],
                        "share": [SCALE * times // (1000 * times + 8 * norm[doc])],
                    }
                )

    chosen = shards.select("shard", "lengths", "doc", "term", "times", "ids")
    return chosen.mapInArrow(shares, "shard bigint, ids array<bigint>, doc array<int>, term array<bigint>, share array<bigint>")


#: a bundle on its way: its queries with the weights of their terms, and the scores so far
STATE = (
    "bundle bigint, shard bigint, terms array<struct<number: int, query: bigint, term: bigint, weight: bigint>>, "
    "query array<int>, doc array<int>, score array<bigint>"
)
FOUND = "query bigint, doc_id bigint, place bigint, score bigint"
FOUND_TYPES = pa.schema([(name.split()[0], pa.int64()) for name in FOUND.split(", ")])


def visit(state: pa.Table, shard: pa.Table, owner: int, bits: tuple[np.ndarray, ...]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per query of a bundle the documents with a score and these scores, with the owner's terms added."""
    terms = state.column("terms").combine_chunks().flatten()
    query, term, weight = (terms.field(name).to_numpy(zero_copy_only=False) for name in ("number", "term", "weight"))
    own = owner_of(term, bits) == owner
    query, term, weight = query[own], term[own], weight[own]
    postings = {n: shard.column(n).combine_chunks().flatten().to_numpy() for n in ("doc", "term", "share")} if shard.num_rows else None
    if postings is not None:
        order = np.argsort(postings["term"], kind="stable")
        postings = {name: column[order] for name, column in postings.items()}
        low, high = (np.searchsorted(postings["term"], term, side) for side in ("left", "right"))
    carried = {n: state.column(n).combine_chunks().flatten().to_numpy() for n in ("query", "doc", "score")}
    count = 1 + max(
        int(carried["doc"].max(initial=-1)), int(postings["doc"].max(initial=-1)) if postings is not None else -1
    )
    scores = np.zeros(count, np.int64)
    for number in range(int(max(carried["query"].max(initial=-1), query.max(initial=-1))) + 1):
        scores[:] = 0
        begin, end = np.searchsorted(carried["query"], [number, number + 1])
        scores[carried["doc"][begin:end]] = carried["score"][begin:end]
        if postings is not None:
            for at in range(*np.searchsorted(query, [number, number + 1])):
                # a document occurs once for each term
                some = slice(low[at], high[at])
                scores[postings["doc"][some]] += weight[at] * postings["share"][some]
        found = np.flatnonzero(scores)
        if len(found):
            yield number, found, scores[found]


def search(
    docs: DataFrame,
    queries: DataFrame,
    best: int = BEST,
    doc_id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    shard_bytes: int = SHARD_BYTES,
    bundle: int = BUNDLE,
) -> DataFrame:
    """The ``best`` documents of each query: ``query_id``, ``rank``, ``doc_id``, ``score``.

    Terms are runs of digits, letters and everything beyond ASCII, with A to Z in
    lower case.  Rare terms weigh more, and repeats and long documents count less.
    Equal scores come by ascending id, a null id last; documents without any term
    of the query are not found.  Repeated documents count and are found once each;
    repeated queries count once, and different texts with one id are one query.
    A query without terms finds nothing.
    """
    spark = docs.sparkSession
    ship_code(spark)
    asked = stored(query_terms(queries, query_id, query_text))
    send = spark.sparkContext.broadcast
    bits = send(sieve(asked.select(F.col("term").alias("key"))))
    shards = stored(shards_of(docs, doc_id, text, bits, shard_bytes))
    size = shards.agg(F.sum("docs").alias("docs"), F.sum("total").alias("total")).first()
    count, total = size.docs or 0, size.total or 1

    held = stored(holders(shards).join(asked.select("term").distinct(), "term", "left_semi"))
    bits = send(tuple(sieve(held.where(F.col("docs") >= share * count).select(F.col("term").alias("key"))) for share in OWNERS))
    weight = F.floor(1000 * F.log((2.0 * count + 2) / (2.0 * F.col("docs") + 1)))
    bundles = max(1, -(-asked.select("query").distinct().count() // bundle))
    terms = (
        asked.join(held, "term")
        .groupBy(F.pmod(F.xxhash64("query"), F.lit(bundles)).alias("bundle"), "query")
        .agg(F.collect_list(F.struct("term", (F.col("times") * weight).alias("weight"))).alias("terms"))
    )
    return ranked(shards, terms, bundles, bits, count, total, best).toDF(query_id, "rank", doc_id, "score")


def ranked(
    shards: DataFrame, terms: DataFrame, bundles: int, bits: object, count: int, total: int, best: int
) -> DataFrame:
    """Send the bundles of ``terms`` past all owners of each shard and rank what they bring back."""
    numbered = terms.withColumn("number", F.row_number().over(Window.partitionBy("bundle").orderBy("query")) - 1)
    packed = stored(
        numbered.select("bundle", "query", "number", F.explode("terms").alias("of"))
        .groupBy("bundle")
        .agg(F.array_sort(F.collect_list(F.struct("number", "query", "of.term", "of.weight"))).alias("terms"))
    )
    lanes = max(1, -(-shards.count() // LANE))
    lane = F.pmod(F.xxhash64("shard"), F.lit(lanes)).alias("lane")
    copies = packed.select("*", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"))
    state = copies.join(shards.select("shard", lane), "lane").select(
        "bundle",
        "shard",
        "terms",
        F.array().cast("array<int>").alias("query"),
        F.array().cast("array<int>").alias("doc"),
        F.array().cast("array<bigint>").alias("score"),
    )

    def visited(owner: int) -> GroupedData:
        """An owner's postings of each shard, for each bundle that comes by."""
        every = F.sequence(F.lit(0), F.lit(bundles - 1)).cast("array<bigint>")
        postings = shares_of(shards, owner, bits, count, total)
        return postings.withColumn("bundle", F.explode(every)).groupBy("bundle", "shard")

    def adding(owner: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        """The visit of a bundle to an owner, after which it goes on with the new scores."""

        def pass_on(state: pa.Table, shard: pa.Table) -> pa.Table:
            if not state.num_rows:
                return state
            found = [*visit(state, shard, owner, bits.value)]
            numbers = np.repeat(np.array([n for n, _, _ in found], np.int32), [len(d) for _, d, _ in found])
            doc, score = (np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (1, 2))
            for name, values in (("query", numbers), ("doc", doc), ("score", score)):
                place = state.schema.get_field_index(name)
                state = state.set_column(place, name, pa.array([values], state.schema.field(name).type))
            return state

        return pass_on

    for owner in range(len(OWNERS)):
        state = state.groupBy("bundle", "shard").cogroup(visited(owner)).applyInArrow(adding(owner), STATE)

    def select(state: pa.Table, shard: pa.Table) -> pa.Table:
        out: dict[str, list] = {name: [] for name in FOUND_TYPES.names}
        if state.num_rows:
            terms = state.column("terms").combine_chunks().flatten()
            queries = dict(zip(terms.field("number").to_pylist(), terms.field("query").to_pylist(), strict=True))
            ids = shard.column("ids").combine_chunks().flatten().to_numpy()
            for number, doc, score in visit(state, shard, len(OWNERS), bits.value):
                top = np.lexsort((doc, ids[doc], -score))[:best]
                columns = ([queries[number]] * len(top), ids[doc[top]], doc[top], score[top])
                for name, values in zip(out, columns, strict=True):
                    out[name].extend(values)
        return pa.table(out, schema=FOUND_TYPES)

    found = state.groupBy("bundle", "shard").cogroup(visited(len(OWNERS))).applyInArrow(select, FOUND)
    order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id", "place")
    return (
        found.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= best)
        .select("query", "rank", F.nullif("doc_id", F.lit(int(NULL_ID))), "score")
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents closest to each benchmark item."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
