"""Benchmark decontamination: find and cut passages of test items in training texts.

The word sequences of the test items form one suffix automaton.  Training texts
stream through it word by word; at every word the automaton knows the longest
run of words ending there that some item contains.  A word is hit when it lies
in such a run of at least ``window`` words, or in a whole item that is shorter.

Words are lower-case runs of letters, digits and non-ASCII characters, so
punctuation and line breaks do not hide a copy.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skytrace.llm.rows import undisturbed, with_columns
from skytrace.llm.textbytes import PLAIN_WORDS, Texts, mix, of_column
from skytrace.sources.tables import read_table

WINDOW = 10
#: bytes of test items whose automaton is held in memory at a time
BLOCK_BYTES = 1 << 20
PAIR_BITS = 22


class SuffixAutomaton:
    """Suffix automaton of several word sequences, with the windows each state ends.

    ``ends[state]`` lists (length, items) for every window that is a suffix of
    the state's words: the windows to report when a text reaches that state
    with a run at least that long.
    """

    def __init__(self, items: dict[object, list[int]], window: int):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for words in items.values():
            state = 0
            for word in words:
                state = self._extend(state, word)
        own: list[dict[int, set]] = [{} for _ in self.next]
        for item, words in items.items():
            size, state = min(window, len(words)), 0
            for place, word in enumerate(words, 1):
                state = self.next[state][word]
                if place >= size:
                    at = state
                    while self.length[self.link[at]] >= size:
                        at = self.link[at]
                    own[at].setdefault(size, set()).add(item)
        self.ends: list[tuple] = [()] * len(self.next)
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__):
            self.ends[state] = (
                *((size, frozenset(found)) for size, found in own[state].items()),
                *self.ends[self.link[state]],
            )

    def _extend(self, last: int, word: int) -> int:
        """State of the run of ``last`` with one more word."""
        known = self.next[last].get(word)
        if known is not None:
            if self.length[known] == self.length[last] + 1:
                return known
            return self._split(last, word, known)
        new = self._add({}, self.length[last] + 1)
        state = last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = new
            state = self.link[state]
        if state < 0:
            self.link[new] = 0
        else:
            known = self.next[state][word]
            exact = self.length[known] == self.length[state] + 1
            self.link[new] = known if exact else self._split(state, word, known)
        return new

    def _add(self, steps: dict[int, int], length: int) -> int:
        self.next.append(steps)
        self.link.append(0)
        self.length.append(length)
        return len(self.next) - 1

    def _split(self, state: int, word: int, known: int) -> int:
        """Give the shorter runs of ``known`` a state of their own."""
        copy = self._add(dict(self.next[known]), self.length[state] + 1)
        self.link[copy], self.link[known] = self.link[known], copy
        while state >= 0 and self.next[state].get(word) == known:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def matches(self, words: list[int]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges of ``words`` inside windows of the items, and those items."""
        steps, link, length, ends = self.next, self.link, self.length, self.ends
        state = size = 0
        spans: list[tuple[int, int]] = []
        items: set = set()
        for place, word in enumerate(words, 1):
            while state and word not in steps[state]:
                state = link[state]
                size = length[state]
            state = steps[state].get(word, 0)
            size = size + 1 if state else 0
            longest = 0
            for window, found in ends[state]:
                if window <= size:
                    longest = max(longest, window)
                    items |= found
            if longest:
                begin = place - longest
                while spans and spans[-1][1] >= begin:
                    begin = min(begin, spans.pop()[0])
                spans.append((begin, place))
        return spans, items


@dataclass
class ItemIndex:
    """An automaton with the vocabulary and word pairs that lead to it."""

    vocabulary: np.ndarray
    pairs: np.ndarray
    shortest: int
    automaton: SuffixAutomaton

    @classmethod
    def build(cls, ids: list, texts: pa.Array, window: int) -> ItemIndex:
        lowered = of_column(texts).lowered()
        words = lowered.words(PLAIN_WORDS)
        vocabulary, codes = np.unique(words.hash, return_inverse=True)
        bounds = words.first.tolist()
        held: dict[object, list[int]] = {}
        for number, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
            if high > low:
                held[(ids[number], number)] = codes[low:high].tolist()
        pairs = np.zeros(1 << PAIR_BITS, dtype=bool)
        inner = words.text[1:] == words.text[:-1]
        pairs[pair_places(codes[:-1][inner], codes[1:][inner])] = True
        shortest = min([window, *map(len, held.values())])
        return cls(vocabulary, pairs, shortest, SuffixAutomaton(held, window))

    def search(self, texts: Texts) -> tuple[np.ndarray, list[list[tuple[int, int]]], list[set]]:
        """Per text: words, hit word ranges, ids of the items found.

        Only stretches whose neighbouring words also follow each other in some
        item are streamed; no other stretch can hold a window.
        """
        words = texts.lowered().words(PLAIN_WORDS)
        spans: list[list[tuple[int, int]]] = [[] for _ in range(len(texts))]
        items: list[set] = [set() for _ in range(len(texts))]
        if len(self.vocabulary) and len(words.hash):
            codes = np.searchsorted(self.vocabulary, words.hash)
            codes[codes == len(self.vocabulary)] = 0
            known = self.vocabulary[codes] == words.hash
            joined = np.zeros(len(codes) + 1, dtype=bool)
            joined[1:-1] = known[:-1] & known[1:] & (words.text[:-1] == words.text[1:])
            joined[1:-1] &= self.pairs[pair_places(codes[:-1], codes[1:])]
            cuts = np.flatnonzero(~joined)
            long = (np.diff(cuts) >= self.shortest) & known[cuts[:-1]]
            for low, high in zip(cuts[:-1][long].tolist(), cuts[1:][long].tolist(), strict=True):
                found, owners = self.automaton.matches(codes[low:high].tolist())
                if found:
                    text = int(words.text[low])
                    shift = low - int(words.first[text])
                    spans[text] += [(begin + shift, end + shift) for begin, end in found]
                    items[text] |= {owner[0] for owner in owners}
        return np.diff(words.first), spans, items


def pair_places(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Place of a pair of word codes in the table of pairs."""
    keys = left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)
    return (mix(keys) >> np.uint64(64 - PAIR_BITS)).astype(np.int64)


def union(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same places as ranges that do not overlap, in order."""
    out: list[tuple[int, int]] = []
    for begin, end in sorted(spans):
        if out and begin <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((begin, end))
    return out


def added_columns(id_type: T.DataType) -> T.StructType:
    span = T.StructType([T.StructField("begin", T.LongType()), T.StructField("end", T.LongType())])
    return T.StructType(
        [
            T.StructField("n_words", T.LongType()),
            T.StructField("hits", T.ArrayType(span)),
            T.StructField("items", T.ArrayType(id_type)),
        ]
    )


def find_items(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    rest: bool = False,
) -> DataFrame:
    """All columns of ``docs`` plus ``n_words``, ``hits`` and ``items``.

    ``hits`` holds the ranges of word numbers that lie in test items, ``items``
    the ids of those items, each once.  Null texts have no words.  Items without words or
    with a null id are never found; items with equal texts are all reported.  With
    ``rest`` there is also a column of that name: the text without the hits, null if it has none.

    The items are taken in blocks of about ``block_bytes``, each of which is
    one automaton sent to all tasks, so the memory needed does not grow with
    the item table.  With more than one block the texts are read once for each.
    """
    spark = docs.sparkSession
    usable = items.where(F.col(item_id).isNotNull() & F.col("text").isNotNull())
    total = usable.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    kind = added_columns(items.schema[item_id].dataType)
    found = docs
    for number in range(blocks):
        rows = usable.where(F.pmod(F.xxhash64(item_id, "text"), F.lit(blocks)) == number)
        table = rows.select(item_id, "text").toArrow()
        texts = pa.concat_arrays([c.cast(pa.large_string()) for c in table.column("text").chunks] or [pa.array([], pa.large_string())])
        index = spark.sparkContext.broadcast(
            ItemIndex.build(table.column(item_id).to_pylist(), texts, window)
        )

        cut = rest and number + 1 == blocks
        if cut:
            kind = T.StructType([*kind.fields, T.StructField("rest", T.StringType())])

        def search(part: Texts, rows: pa.RecordBatch, index=index, later=number > 0, cut=cut) -> dict:
            counts, spans, owners = index.value.search(part)
            if later:
                before = zip(rows.column("hits").to_pylist(), rows.column("items").to_pylist(), strict=True)
                for i, (hits, ids) in enumerate(before):
                    spans[i] += [(hit["begin"], hit["end"]) for hit in hits]
                    owners[i].update(ids)
            hits = [[{"begin": a, "end": b} for a, b in union(found)] for found in spans]
            columns = {"n_words": counts, "hits": hits, "items": [list(found) for found in owners]}
            return columns | ({"rest": remainders(part, hits)} if cut else {})

        found = with_columns(found, text, kind, search)
        if number + 1 < blocks:
            found = found.checkpoint()
    return found


def remainders(part: Texts, hits: list[list[dict]]) -> list[str | None]:
    """Each text without the words of its hits, with a space in their place; null without any."""
    out: list[str | None] = [None] * len(hits)
    hit = [i for i, found in enumerate(hits) if found]
    if not hit:
        return out
    words = part.lowered().words(PLAIN_WORDS)
    for i in hit:
        low, begin, end = int(words.first[i]), int(part.starts[i]), int(part.starts[i + 1])
        kept = []
        for found in hits[i]:
            kept.append(part.data[begin : words.begin[low + found["begin"]]].tobytes())
            begin = int(words.end[low + found["end"] - 1])
        out[i] = b" ".join([*kept, part.data[begin:end].tobytes()]).decode()
    return out


def without_items(
    docs: DataFrame,
    items: DataFrame,
    text: str = "text",
    max_coverage: float = 0.5,
) -> DataFrame:
    """``docs`` without the passages of test items, same columns.

    Cuts every hit range out of the text, also short items found whole (a space
    takes its place), and drops the texts of which items cover more than
    ``max_coverage``.  Other texts are left as they are.
    """
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda s, h: s + h["end"] - h["begin"])

    def clean(plain: DataFrame) -> DataFrame:
        found = find_items(plain, items, rest=True).where(hit <= F.col("n_words") * max_coverage)
        return found.withColumn("text", F.coalesce("rest", "text"))

    return undisturbed(docs, text, clean)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many words lie in benchmark items, and which items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = find_items(docs, read_table(spark, data_dir, "benchmark"))
    names = F.array_sort(F.transform("items", lambda item: item.cast("string")))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda s, h: s + h["end"] - h["begin"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
