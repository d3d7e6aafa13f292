"""Near duplicates by an n-gram Jaccard join with adaptive multi-match prefixes.

A text is the set of its runs of five words.  Two texts link when the sets
overlap by at least ``percent`` of their union, and linked texts form classes.

All sets are sorted in one order, rare shingles first.  Similar sets must then
share some of the first few shingles of each, the *prefix*.  Texts whose prefix
would meet many others get a longer one, and the longer both prefixes are, the
more shingles they must share before the texts are compared.  The order comes
from counts of all shingles in a table of fixed size: it steers the cost only, so
shingles that share a counter do no harm.

The smaller of two similar sets must meet the other within a still shorter part of
its prefix, the *core*.  So a shingle that lies in no set's core is dropped, and
others only bring those sets that have it there together with the rest.  Pages made
from one template, which share less than similar texts do, meet in no core.

Copies with equal sets are one entry from the start.  A shingle's entries first
meet just a few *hubs* among them; half of these are the sets with the most
widespread shingles, as edited copies resemble their common source more than each
other.  Then only sets that this has not brought into one class are counted against
each other, in blocks of bounded size.  Either way only pairs that share enough
prefix shingles are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm import dealing
from skytrace.llm.components import components
from skytrace.llm.rows import quoted, stored
from skytrace.llm.textbytes import SPACED_WORDS, Texts, mix, shingles, slices
from skytrace.settings import ship_code
from skytrace.sources.tables import read_table

WORDS = 5
PERCENT = 80
BUCKET_BYTES = 16 << 20
#: counters of shingles; one byte each is sent to all tasks
COUNTER_BITS = 22
CHUNK_BITS = 16
#: steps of the counters' logarithm: eight for each doubling
STEPS = 8
#: a prefix is costly when its shingles are in this many times the mean number of texts
COSTLY = 8
#: sets of one group that are counted against each other at a time
BLOCK = 2048
#: pairs of texts that are unpacked at a time
UNPACKED = 256
#: pairs held at a time while counting
PAIRS = 1 << 18
#: sets of each shingle that all its others are compared with at first
HUBS = 4
#: bits of the sieve that holds back texts without a partner; sent to all tasks
SIEVE_BITS = 25
#: bits in one value of Spark's bitmap functions
BITMAP_BITS = 15
ENTRIES, ROWS, SPOKES = range(3)


class Sets:
    """The distinct shingles of each text in a slice, by text and then by hash."""

    def __init__(self, texts: Texts, words: int):
        runs = texts.lowered().words(SPACED_WORDS)
        at, hashes = shingles(runs, words)
        text = runs.text[at].astype(np.uint32)
        order = np.argsort(hashes)
        order = order[np.argsort(text[order], kind="stable")]
        hashes, text = hashes[order], text[order]
        new = np.ones(len(text), dtype=bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
        self.hashes, self.text = hashes[new], text[new]
        self.first = np.searchsorted(self.text, np.arange(len(texts) + 1))
        self.sizes = np.diff(self.first)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(self.hashes), dtype=np.uint64)])
        #: equal for equal sets
        self.keys = mix(sums[self.first[1:]] - sums[self.first[:-1]] + self.sizes.astype(np.uint64)).view(np.int64)


def count_shingles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1 << COUNTER_BITS, dtype=np.int64)
    for batch in batches:
        for _, _, texts in slices(batch.column(0)):
            places = (Sets(texts, words).hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)
            np.add.at(counts, places, 1)
    if counts.any():
        for number, part in enumerate(counts.reshape(-1, 1 << CHUNK_BITS)):
            yield from dealing.deal(np.full(len(part), number), 0, lambda at, part=part: {"count": part[at]})


def add_counts(group: pa.Table) -> Iterator[pa.RecordBatch]:
    total = sum(table.column("count").to_numpy() for table in dealing.opened(group, 0))
    steps = np.round(np.log2(1 + total) * STEPS).clip(0, 255).astype(np.uint8)
    yield pa.RecordBatch.from_arrays(
        [group.column("bucket").combine_chunks()[:1], pa.array([0], pa.int32()), pa.array([steps.tobytes()])],
        schema=dealing.ROWS,
    )


def shingle_counts(rows: DataFrame, words: int) -> np.ndarray:
    """Logarithm of how many texts have the shingles of each counter."""
    dealt = rows.select("text").mapInArrow(lambda batches: count_shingles(batches, words), dealing.SCHEMA)
    out = np.zeros((1 << COUNTER_BITS - CHUNK_BITS, 1 << CHUNK_BITS), dtype=np.uint8)
    for row in dealing.in_buckets(dealt, add_counts, dealing.SCHEMA, dealing.ROWS).toLocalIterator():
        out[row.bucket] = np.frombuffer(row.block, np.uint8)
    return out.reshape(-1)


def prefixes(
    sets: Sets, counts: np.ndarray, mean: float, percent: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Prefix shingles of all sets.

    Gives their places and whether each is in the core; and per set, how many shingles
    lie beyond the prefix, how many beyond the core, and how widespread it is.
    """
    steps = counts[(sets.hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)]
    order = np.argsort(steps, kind="stable")
    order = order[np.argsort(sets.text[order], kind="stable")]
    place = np.arange(len(order)) - np.repeat(sets.first[:-1], sets.sizes)
    # a similar set has at least this share of the shingles
    shortest = sets.sizes - (percent * sets.sizes + 99) // 100 + 1
    # and one that is no smaller has at least this share of them
    core = sets.sizes - -(-2 * percent * sets.sizes // (100 + percent)) + 1
    base, inner = place < shortest[sets.text], place < core[sets.text]
    met = np.bincount(sets.text[inner], np.exp2(steps[order][inner] / STEPS), len(sets.sizes))
    cost = np.log2(np.maximum(1, met / np.maximum(core, 1) / (COSTLY * mean)))
    more = (sets.sizes * cost / 32).astype(np.int64)
    length, core = np.minimum(sets.sizes, shortest + more), np.minimum(sets.sizes, core + more)
    spread = np.bincount(sets.text[base], steps[order][base], len(sets.sizes)) / np.maximum(shortest, 1)
    chosen = place < length[sets.text]
    inner = (place < core[sets.text])[chosen]
    return order[chosen], inner, sets.sizes - length, sets.sizes - core, spread.astype(np.uint8)


def deal_prefixes(
    batches: Iterator[pa.RecordBatch], buckets: int, counts: np.ndarray, words: int, percent: int
) -> Iterator[pa.RecordBatch]:
    mean = float(np.exp2(counts / STEPS, dtype=np.float32).mean())
    for batch in batches:
        for low, high, texts in slices(batch.column(1), 1 << 20):
            sets = Sets(texts, words)
            at, inner, rest, outside, spread = prefixes(sets, counts, mean, percent)
            ids = batch.column(0).slice(low, high - low)
            yield from dealing.deal(
                (sets.keys.view(np.uint64) % np.uint64(buckets)).astype(np.int64),
                ROWS,
                lambda o, sets=sets, ids=ids, rest=rest, outside=outside: {
                    "id": ids.take(pa.array(o)),
                    "key": sets.keys[o],
                    "size": sets.sizes[o],
                    "rest": rest[o],
                    "outside": outside[o],
                },
            )
            # of copies in the slice, one travels
            _, lone = np.unique(sets.keys, return_index=True)
            single = np.zeros(len(texts), dtype=bool)
            single[lone] = True
            lone = single[sets.text[at]]
            at, inner = at[lone], inner[lone]
            token, key, wide = sets.hashes[at], sets.keys[sets.text[at]], spread[sets.text[at]]
            yield from dealing.deal(
                (token % np.uint64(buckets)).astype(np.int64),
                ENTRIES,
                lambda o, token=token, key=key, wide=wide, inner=inner: {
                    "token": token[o].view(np.int64), "key": key[o], "spread": wide[o], "core": inner[o].view(np.int8),
                },
            )


FOUND = "kind int, id bigint, key bigint, token bigint, hub bigint, size bigint, rest bigint, outside bigint"
FOUND_TYPES = pa.schema(
    [("kind", pa.int32()), *((n, pa.int64()) for n in ("id", "key", "token", "hub", "size", "rest", "outside"))]
)


def found_rows(kind: int, count: int, **columns: object) -> pa.RecordBatch:
    columns["kind"] = np.full(count, kind, np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(count, f.type)
            for f in FOUND_TYPES
        ],
        schema=FOUND_TYPES,
    )


def shared_tokens(group: pa.Table) -> Iterator[pa.RecordBatch]:
    """The rows of a bucket, its prefix shingles that several sets have, and pairs of these sets with hubs.

    A pair's ``size`` is the number of shingles at which the two met.  A shingle's
    ``outside`` is 0 if it lies in the set's core.
    """
    for table in dealing.opened(group, ROWS):
        columns = {n: table.column(n).combine_chunks() for n in ("id", "key", "size", "rest", "outside")}
        yield found_rows(ROWS, table.num_rows, **columns)
    entries = dealing.joined(dealing.opened(group, ENTRIES), ["token", "key", "spread", "core"])
    order = np.argsort(entries["token"])
    token, key, spread, core = (entries.pop(n)[order] for n in ("token", "key", "spread", "core"))
    again = token[1:] == token[:-1]
    several = np.zeros(len(token), dtype=bool)
    several[1:] |= again
    several[:-1] |= again
    if several.any():
        # a shingle in no set's core brings nobody together
        firsts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
        cores = np.add.reduceat(core.astype(np.int64), firsts)
        several &= np.repeat(cores > 0, np.diff(np.append(firsts, len(token))))
    token, key, spread, core = token[several], key[several], spread[several].astype(np.int64), core[several]
    if not len(token):
        return
    order = np.lexsort((key, token))
    token, key, spread, core = token[order], key[order], spread[order], core[order]
    new = np.ones(len(token), dtype=bool)
    new[1:] = (token[1:] != token[:-1]) | (key[1:] != key[:-1])
    token, key, spread, core = token[new], key[new], spread[new], core[new]
    firsts = np.flatnonzero(np.concatenate([[True], token[1:] != token[:-1]]))
    sizes = np.diff(np.concatenate([firsts, [len(token)]]))
    kept = np.repeat(sizes, sizes) > 1
    place = np.repeat(np.arange(len(sizes)), sizes)
    spokes = []
    for turn in range(HUBS):
        # the same few sets come first for most shingles of a group, so pairs repeat and are few
        rank = -spread if turn < HUBS // 2 else np.zeros_like(spread)
        order = np.lexsort((mix(key.view(np.uint64) ^ np.uint64(turn)), rank, token))
        hub = np.repeat(key[order][firsts], sizes)
        if turn == 0:
            yield found_rows(ENTRIES, int(kept.sum()), token=token[kept], key=key[kept], hub=hub[kept], outside=1 - core[kept])
        apart = hub != key
        spokes.append(np.stack([np.minimum(hub, key)[apart], np.maximum(hub, key)[apart], place[apart]]))
    hub, key, place = np.concatenate(spokes, axis=1)
    order = np.lexsort((place, key, hub))
    hub, key, place = hub[order], key[order], place[order]
    pair = np.ones(len(hub), dtype=bool)
    pair[1:] = (hub[1:] != hub[:-1]) | (key[1:] != key[:-1])
    met = pair.copy()
    met[1:] |= place[1:] != place[:-1]
    times = np.bincount(np.cumsum(pair)[met] - 1, minlength=int(pair.sum()))
    yield found_rows(SPOKES, int(pair.sum()), hub=hub[pair], key=key[pair], size=times)


def sieve(keys: DataFrame) -> np.ndarray:
    """Bytes of a bit table of fixed size in which the bit of each given ``key`` is set."""
    place = F.pmod("key", F.lit(1 << SIEVE_BITS)) + 1
    maps = keys.groupBy(F.bitmap_bucket_number(place).alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")
    )
    out = np.zeros((1 << SIEVE_BITS - BITMAP_BITS, 1 << BITMAP_BITS - 3), dtype=np.uint8)
    for row in maps.toLocalIterator():
        out[row.chunk - 1] = np.frombuffer(row.bits, np.uint8)
    return out.reshape(-1)


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = keys & ((1 << SIEVE_BITS) - 1)
    return (bits[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def set_texts(rows: DataFrame, wanted: DataFrame, words: int) -> DataFrame:
    """One text for each ``key`` of a set in ``wanted``, packed as it will travel.

    The sieve keeps most other texts from being shuffled.  The more keys are
    wanted the more it lets through; the join then drops the rest.
    """
    bits = rows.sparkSession.sparkContext.broadcast(sieve(wanted))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor().compress
        for batch in batches:
            for low, high, texts in slices(batch.column(0)):
                keys = Sets(texts, words).keys
                at = pa.array(np.flatnonzero(passes(bits.value, keys)))
                plain = batch.column(0).slice(low, high - low).take(at).to_pylist()
                packed = pa.array([pack((text or "").encode()) for text in plain], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(keys).take(at), packed], names=["key", "text"])

    found = rows.select("text").mapInArrow(keyed, "key bigint, text binary")
    return found.join(wanted, "key", "left_semi").groupBy("key").agg(F.first("text").alias("text"))


def unpacked(packed: pa.Array) -> pa.Array:
    unpack = zstandard.ZstdDecompressor().decompress
    return pa.array([unpack(text) for text in packed.to_pylist()], pa.binary()).cast(pa.string())


def linked(pairs: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs ``a``, ``b`` whose sets overlap enough.  Only texts that occur in pairs travel."""
    paired = pairs.select(F.col("a").alias("key")).unionAll(pairs.select("b")).distinct()
    texts = stored(set_texts(rows, paired, words))
    named = [texts.select(F.col("key").alias(n), F.col("text").alias(f"text_{n}")) for n in "ab"]

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, UNPACKED):
                yield from overlapping(whole.slice(start, UNPACKED))

    def overlapping(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text_b = unpacked(batch.column("text_b"))
        for low, high, texts in slices(unpacked(batch.column("text_a"))):
            part = batch.slice(low, high - low)
            left = Sets(texts, words)
            for begin, end, others in slices(text_b.slice(low, high - low)):
                right = Sets(others, words)
                chosen = slice(left.first[begin], left.first[end])
                mine = mix(left.text[chosen].astype(np.uint64)) ^ left.hashes[chosen]
                other = mix(right.text.astype(np.uint64) + np.uint64(begin)) ^ right.hashes
                common = left.text[chosen][np.isin(mine, other)] - begin
                shared = np.bincount(common, minlength=end - begin)
                union = left.sizes[begin:end] + right.sizes - shared
                good = np.flatnonzero(100 * shared >= percent * union) + begin
                at = pa.array(good)
                yield pa.RecordBatch.from_arrays(
                    [part.column("a").take(at), part.column("b").take(at)], names=["a", "b"]
                )

    both = pairs.join(named[0], "a").join(named[1], "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(compared, "a bigint, b bigint")


COUNTED = "a bigint, b bigint, shared bigint, needed bigint"
COUNTED_TYPES = pa.schema([(n, pa.int64()) for n in ("a", "b", "shared", "needed")])


def before(size: np.ndarray, key: np.ndarray, other_size: np.ndarray, other_key: np.ndarray) -> np.ndarray:
    """Whether each set is smaller than the other, or has the smaller key if they are equal in size."""
    return (size < other_size) | ((size == other_size) & (key < other_key))


def shared_counts(group: pa.Table, percent: int) -> Iterator[pa.RecordBatch]:
    """How many shingles of its block each pair of sets shares, and how many it must share in all.

    Shingles that two sets share beyond the smaller one's core or the other's prefix
    are at most the rest of that set, so the others must be among those counted here.
    Pairs that cannot get there with all their shingles in other blocks are left
    out, as are pairs of one class and pairs of too different sizes.
    """
    names = ("block", "token", "key", "size", "label", "rest", "entries", "part", "low", "high", "core", "edge")
    columns = [group.column(n).to_numpy() for n in names]
    # sets with a shingle in their core come first and meet all that follow
    order = np.lexsort((columns[2], columns[11], columns[1], columns[0]))
    block, token, key, size, label, rest, entries, part, low, high, core, edge = (column[order] for column in columns)
    one_part = low == high
    last = np.flatnonzero(np.concatenate([(block[1:] != block[:-1]) | (token[1:] != token[:-1]), [True]]))
    partners = np.where(edge == 0, last[np.searchsorted(last, np.arange(len(key)))] - np.arange(len(key)), 0)

    # entries of one set in one block follow each other, and are counted at one time
    by_set = np.lexsort((key, block))
    new = (block[by_set][1:] != block[by_set][:-1]) | (key[by_set][1:] != key[by_set][:-1])
    bounds = np.flatnonzero(np.concatenate([[True], new, [True]]))
    number = np.empty(len(key), np.int64)
    number[by_set] = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    elsewhere = entries - np.diff(bounds)[number]
    ends = np.concatenate([[0], np.cumsum(partners[by_set])])[bounds]
    begin = 0
    while begin < len(bounds) - 1:
        end = max(begin + 1, int(np.searchsorted(ends, ends[begin] + PAIRS, "right")) - 1)
        some = by_set[bounds[begin] : bounds[end]]
        begin = end
        lengths = partners[some]
        i = np.repeat(some, lengths)
        j = i + 1 + np.arange(len(i)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        # sets of one part meet in the block of that part alone
        good = (
            (label[i] != label[j])
            & ((part[i] != part[j]) | one_part[i])
            & (np.minimum(size[i], size[j]) * 100 >= np.maximum(size[i], size[j]) * percent)
            & ((edge[j] == 0) | before(size[i], key[i], size[j], key[j]))
        )
        i, j = i[good], j[good]
        # the smaller set first
        swap = ~before(size[i], key[i], size[j], key[j])
        i, j = np.where(swap, j, i), np.where(swap, i, j)
        _, first, shared = np.unique(number[i] * len(bounds) + number[j], return_index=True, return_counts=True)
        i, j = i[first], j[first]
        needed = -(-percent * (size[i] + size[j]) // (100 + percent)) - np.maximum(core[i], rest[j])
        likely = shared + np.minimum(elsewhere[i], elsewhere[j]) >= needed
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(v[likely], pa.int64())
                for v in (np.minimum(key[i], key[j]), np.maximum(key[i], key[j]), shared, needed)
            ], schema=COUNTED_TYPES
        )


def open_pairs(
    entries: DataFrame, near: DataFrame, labels: DataFrame, sets: DataFrame, buckets: int, percent: int
) -> DataFrame:
    """Pairs that may link and that no class holds yet.

    Only shingles whose sets are of several classes matter.  Those with the
    same hub form a group.  A group of many sets is cut into parts of about
    ``BLOCK`` sets, and each pair of parts is a block of its own.
    """
    marked = entries.join(labels.select(F.col("node").alias("key"), "label"), "key", "left").select(
        "token", "hub", "key", "edge", F.coalesce("label", "key").alias("label")
    )
    mixed = (
        marked.groupBy("token").agg(F.min("label").alias("least"), F.max("label").alias("most")).where("least <> most")
    )
    held = stored(marked.join(mixed.select("token"), "token", "left_semi"))
    parts = held.groupBy("hub").agg(F.ceil(F.count_distinct("key") / BLOCK).cast("long").alias("parts"))
    dealt = (
        held.join(parts, "hub")
        .join(held.groupBy("key").agg(F.count("*").alias("entries")), "key")
        .join(sets, "key")
        .withColumn("part", F.pmod(F.xxhash64("key"), "parts"))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
        .withColumn("low", F.least("part", "other"))
        .withColumn("high", F.greatest("part", "other"))
        .withColumn("block", F.xxhash64("hub", "low", "high"))
        .select("block", "token", "key", "size", "label", "rest", "entries", "part", "low", "high", "core", "edge")
    )
    counted = dealt.groupBy(F.pmod("block", F.lit(buckets))).applyInArrow(
        lambda group: pa.Table.from_batches(list(shared_counts(group, percent)), schema=COUNTED_TYPES), COUNTED
    )
    pairs = counted.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.max("needed").alias("needed"))
    return pairs.where("shared >= needed").select("a", "b").join(near, ["a", "b"], "left_anti")


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", words: int = WORDS, percent: int = PERCENT
) -> DataFrame:
    """Per row of ``docs``: its id, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the row's class.  Texts are compared
    as words between white space, with A to Z in lower case; a text of fewer
    words is one shingle.  A null text or one without words is linked with
    nothing and names itself.  ``doc_id`` must be a whole number; a null id
    belongs to its class without naming it.  Repeated rows give repeated rows.
    """
    spark = docs.sparkSession
    ship_code(spark)
    rows = docs.select(F.col(quoted([doc_id])[0]).cast("long").alias("id"), F.col(quoted([text])[0]).alias("text"))
    counts = spark.sparkContext.broadcast(shingle_counts(rows, words))
    buckets = dealing.bucket_count(rows, "text", BUCKET_BYTES)
    dealt = rows.mapInArrow(
        lambda batches: deal_prefixes(batches, buckets, counts.value, words, percent), dealing.SCHEMA
    )
    found = stored(
        dealt.groupBy("bucket").applyInArrow(
            lambda group: pa.Table.from_batches(list(shared_tokens(group)), schema=FOUND_TYPES), FOUND
        )
    )
    every = found.where(F.col("kind") == ROWS).select("id", "key", "size", "rest", "outside")
    entries = found.where(F.col("kind") == ENTRIES).select("token", "hub", "key", F.col("outside").alias("edge"))
    involved = entries.select("key").distinct()
    sets = stored(
        every.join(involved, "key", "left_semi")
        .groupBy("key")
        .agg(F.max("size").alias("size"), F.max("rest").alias("rest"), F.max("outside").alias("core"))
    )
    side_a, side_b = (
        sets.select(F.col("key").alias(n), *(F.col(c).alias(f"{c}_{n}") for c in ("size", "rest", "core")))
        for n in "ab"
    )
    smaller = F.col("size_a") < F.col("size_b")
    beyond = F.when(smaller, F.greatest("core_a", "rest_b")).otherwise(F.greatest("core_b", "rest_a"))
    # pairs that met at too few hubs' shingles are left to the full count below
    near = stored(
        found.where(F.col("kind") == SPOKES)
        .groupBy(F.col("hub").alias("a"), F.col("key").alias("b"))
        .agg(F.sum("size").alias("shared"))
        .join(side_a, "a")
        .join(side_b, "b")
        .where(F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent)
        .where(
            (F.col("shared") + beyond) * (100 + percent)
            >= (F.col("size_a") + F.col("size_b")) * percent
        )
        .select("a", "b")
    )
    labels = components(linked(near, rows, words, percent))

    between = stored(open_pairs(entries, near, labels, sets, buckets, percent))
    if not between.isEmpty():
        more = linked(between, rows, words, percent)
        labels = components(labels.select(F.col("node").alias("a"), F.col("label").alias("b")).unionAll(more))

    labelled = every.where("size > 0").join(labels, F.col("key") == F.col("node"), "left").select(
        "id", "size", F.coalesce("label", "key").alias("label")
    )
    names = labelled.groupBy("label").agg(F.min("id").alias("component_id"))
    alone = every.where("size = 0").select("id", "size", F.col("id").alias("component_id"))
    return (
        labelled.join(names, "label")
        .select("id", "size", "component_id")
        .unionAll(alone)
        .toDF(doc_id, "n_shingles", "component_id")
    )


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of its shingles and its class of near duplicates."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
