"""Byte-pair encoding of whole texts, and decoding back to vocabulary strings.

A text becomes lower-case words, and each word a doubly linked list of symbols.
A priority queue holds the merges that neighbours allow, lowest rank first; an
entry whose neighbours have changed meanwhile is skipped.  Words repeat, so each
worker keeps the symbols of recent ones and merges only new words.  Nothing is
shuffled, and apart from that memory work is done a slice of texts at a time.
"""

from __future__ import annotations

import hashlib
import json
import os
import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from tokenizers import Tokenizer

from skytrace.llm.rows import quoted, with_columns
from skytrace.llm.textbytes import Texts
from skytrace.settings import ship_code
from skytrace.sources.tables import read_table

VOCABULARY = "word_bpe_49k.json"
#: words whose symbols a worker remembers, about 100 MB
REMEMBERED = 1 << 19
SPACE, LETTER, NUMBER, OTHER, UNASSIGNED = range(5)
#: places of symbols and ids of tokens fit in so many bits
PLACE_BITS = ID_BITS = 32


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """For each code point whether it is white space, a letter, a number or something else."""
    first = {"L": LETTER, "N": NUMBER, "Z": SPACE}
    kinds = [unicodedata.category(chr(code)) for code in range(0x110000)]
    table = np.array([UNASSIGNED if k == "Cn" else first.get(k[0], OTHER) for k in kinds], np.uint8)
    table[[*range(9, 14), 0x85]] = SPACE
    return table


def normal(text: str) -> str:
    """Composed characters in lower case, each by itself (a final sigma is like any other)."""
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def split_words(texts: list[str]) -> tuple[Texts, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, and where each word begins and ends in them and in which text it is.

    Words are runs of letters, single numbers, runs of other characters, and the
    endings 's 't 're 've 'm 'll 'd where such a run would be an apostrophe alone.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    starts = np.cumsum([0, *map(len, texts)])
    kind = character_kinds()[codes]
    new = np.ones(len(codes) + 1, dtype=bool)
    new[1:-1] = (kind[1:] != kind[:-1]) | (kind[1:] == NUMBER)
    new[starts] = True
    edges = np.flatnonzero(new)
    begin, end = edges[:-1], edges[1:].copy()
    word = kind[begin] != SPACE
    begin, end = begin[word].copy(), end[word]
    text = np.searchsorted(starts, begin, "right") - 1

    # an apostrophe alone takes the first letters of the word right behind it
    alone = np.flatnonzero((codes[begin] == ord("'")) & (end - begin == 1))
    alone = alone[alone + 1 < len(begin)]
    alone = alone[(begin[alone + 1] == end[alone]) & (text[alone + 1] == text[alone])]
    after = np.append(codes, [0, 0])
    one, two = after[end[alone]], after[end[alone] + 1]
    two = np.where(end[alone + 1] - begin[alone + 1] > 1, two, 0)
    taken = np.isin(one, [ord(c) for c in "stmd"]).astype(np.int64)
    for ending in ("re", "ve", "ll"):
        taken[(one == ord(ending[0])) & (two == ord(ending[1]))] = 2
    end[alone] += taken
    begin[alone + 1] += taken
    left = begin < end

    width = np.ones(len(codes) + 1, np.int64)
    for limit in (0x7F, 0x7FF, 0xFFFF):
        width[1:] += codes > limit
    width[0] = 0
    at = np.cumsum(width)
    data = np.frombuffer("".join(texts).encode(), np.uint8)
    return Texts(data, at[starts]), at[begin[left]], at[end[left]], text[left]


@dataclass
class Vocabulary:
    """What a vocabulary file says: ids of first symbols, merges with their ranks, and all strings."""

    #: id of each byte inside a word, and of each byte at its end
    inner: list[int]
    last: list[int]
    #: rank of each pair of ids (packed in one number), and the id that each rank makes
    ranks: dict[int, int]
    made: list[int]
    strings: list[str | None]
    rules: str
    known: dict[int, bytes] = field(default_factory=dict)
    splitter: Tokenizer | None = None

    @classmethod
    def read(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as lines:
            whole = json.load(lines)
        model = whole["model"]
        ids, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        # bytes that are no visible character are written as characters from 256 on
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        signs = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}
        ranks, made = {}, []
        for left, right in (m.split(" ") if isinstance(m, str) else m for m in model["merges"]):
            ranks[ids[left] << ID_BITS | ids[right]] = len(made)
            made.append(ids[left + right])
        strings: list[str | None] = [None] * (1 + max(ids.values()))
        for token, number in ids.items():
            strings[number] = token
        return cls(
            [ids[signs[b]] for b in range(256)],
            [ids[signs[b] + suffix] for b in range(256)],
            ranks,
            made,
            strings,
            json.dumps(whole),
        )

    def merged(self, word: bytes) -> bytes:
        """The token ids of a word, as an array of 32-bit numbers."""
        ids = [*(self.inner[b] for b in word[:-1]), self.last[word[-1]], -1]
        size = len(word)
        before, after = list(range(-1, size)), list(range(1, size + 2))
        ranks, made = self.ranks, self.made
        queue = []
        for at in range(size - 1):
            rank = ranks.get(ids[at] << ID_BITS | ids[at + 1])
            if rank is not None:
                queue.append(rank << PLACE_BITS | at)
        heapify(queue)
        while queue:
            entry = heappop(queue)
            rank, at = entry >> PLACE_BITS, entry & (1 << PLACE_BITS) - 1
            right = after[at]
            # symbols that were merged away have the id -1, which no pair has
            if ids[at] < 0 or ranks.get(ids[at] << ID_BITS | ids[right]) != rank:
                continue
            ids[at], ids[right] = made[rank], -1
            after[at] = after[right]
            before[after[right]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < size:
                    rank = ranks.get(ids[left] << ID_BITS | ids[after[left]])
                    if rank is not None:
                        heappush(queue, rank << PLACE_BITS | left)
        return np.array([i for i in ids if i >= 0], np.uint32).tobytes()

    def unusual(self, text: str) -> list[str]:
        """Words of a text with characters that this Python does not know, by the file's own rules."""
        coder = self.splitter = self.splitter or Tokenizer.from_str(self.rules)
        split = coder.pre_tokenizer.pre_tokenize_str(coder.normalizer.normalize_str(text))
        return [word for word, _ in split]

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Token ids of each text."""
        plain = [normal(text) for text in texts]
        kinds = character_kinds()
        strange = {
            i: text
            for i, text in enumerate(texts)
            if not text.isascii() and (kinds[np.frombuffer(text.encode("utf-32-le"), np.uint32)] == UNASSIGNED).any()
        }
        data, begin, end, text = split_words(["" if i in strange else t for i, t in enumerate(plain)])
        coded = pa.array(data.hashes(begin, end)).dictionary_encode()
        word, hashes = coded.indices.to_numpy(), coded.dictionary.to_numpy()
        first = np.empty(len(hashes), np.int64)
        first[word[::-1]] = np.arange(len(word))[::-1]
        if len(self.known) + len(hashes) > REMEMBERED:
            self.known.clear()
        known, found, whole = self.known, [], data.data.tobytes()
        for key, low, high in zip(hashes.tolist(), begin[first].tolist(), end[first].tolist(), strict=True):
            ids = known.get(key)
            if ids is None:
                ids = known[key] = self.merged(whole[low:high])
            found.append(ids)
        sizes = np.array([len(ids) // 4 for ids in found], np.int64)
        flat = np.frombuffer(b"".join(found), np.uint32)
        starts = np.cumsum(sizes) - sizes
        count = sizes[word]
        ends = np.cumsum(count)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts[word] - ends + count, count)
        ids = flat[at].astype(np.int32)
        tokens = np.bincount(text, count, len(texts)).astype(np.int64)
        if not strange:
            return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *tokens]), pa.int32()), pa.array(ids))
        lists = np.split(ids, np.cumsum(tokens)[:-1])
        signs = {sign: b for b, sign in enumerate(self.signs())}
        for i, odd in strange.items():
            words = [bytes(signs[c] for c in w) for w in self.unusual(odd)]
            lists[i] = np.frombuffer(b"".join(map(self.merged, words)), np.uint32).astype(np.int32)
        return pa.array(lists, pa.list_(pa.int32()))

    def signs(self) -> list[str]:
        """The character that stands for each byte."""
        return [self.strings[i] or "" for i in self.inner]

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Vocabulary strings of each list of ids, joined by spaces; unknown ids are left out."""
        flat = ids.flatten()
        inside = pc.and_kleene(pc.greater_equal(flat, 0), pc.less(flat, len(self.strings)))
        strings = pa.array(self.strings, pa.string()).take(pc.if_else(inside, flat, None))
        size = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
        if strings.null_count:
            owner = np.repeat(np.arange(len(size)), size)
            kept = strings.is_valid()
            size = np.bincount(owner[kept.to_numpy(zero_copy_only=False)], minlength=len(size))
            strings = strings.filter(kept)
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(np.cumsum([0, *size]), pa.int32()), strings), " ")


#: the vocabulary that a worker has at hand, by its path
_READ: dict[str, Vocabulary] = {}


def vocabulary_of(sent: object) -> Vocabulary:
    """The broadcast vocabulary; a worker keeps it, with the words it remembers, between tasks."""
    name, given = sent.value
    if name not in _READ:
        _READ.clear()
        _READ[name] = given
    return _READ[name]


def send_vocabulary(spark: SparkSession, path: str | None) -> object:
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    given = Vocabulary.read(path)
    return spark.sparkContext.broadcast((hashlib.sha256(given.rules.encode()).hexdigest(), given))


def strings_of(texts: Texts) -> list[str]:
    whole = texts.data.tobytes()
    return [whole[a:b].decode() for a, b in zip(texts.starts[:-1], texts.starts[1:], strict=True)]


def encode(docs: DataFrame, text: str = "text", ids: str = "token_ids", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with the token ids of each text in column ``ids``; null and empty texts have none.

    ``vocabulary`` is a file of the tokenizers library with lower-case words and
    a word-end mark.  It defaults to ``VOCABULARY`` in the folder that the variable
    TOKENIZER_DIR names, and is read where the job is started.  Special tokens in a
    text are ordinary text.
    """
    sent = send_vocabulary(docs.sparkSession, vocabulary)
    added = T.StructType([T.StructField(ids, T.ArrayType(T.IntegerType()))])
    return with_columns(docs, text, added, lambda texts, _: {ids: vocabulary_of(sent).encode(strings_of(texts))})


def decode(rows: DataFrame, ids: str = "token_ids", text: str = "decoded", vocabulary: str | None = None) -> DataFrame:
    """``rows`` with the vocabulary strings of column ``ids``, joined by spaces, in column ``text``.

    Null lists give an empty text; null and unknown ids are left out.  A column of
    the name ``text`` is replaced.
    """
    ship_code(rows.sparkSession)
    sent = send_vocabulary(rows.sparkSession, vocabulary)
    held = [f for f in rows.schema.fields if f.name != text]
    place = [f.name for f in held].index(ids)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = vocabulary_of(sent).decode(batch.column(place).cast(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*(f.name for f in held), text])

    chosen = rows.select(*quoted([f.name for f in held]))
    return chosen.mapInArrow(decoded, T.StructType([*held, T.StructField(text, T.StringType())]))


DIGESTS = T.StructType(
    [
        T.StructField("n_tokens", T.LongType()),
        T.StructField("ids_sha256", T.StringType()),
        T.StructField("decoded_sha256", T.StringType()),
    ]
)


def token_digests(docs: DataFrame, text: str = "text", vocabulary: str | None = None) -> DataFrame:
    """``docs`` with ``n_tokens`` and digests of the ids of each text and of what they decode to.

    The ids are digested as decimal numbers with single spaces between them.
    Encoding and decoding happen in one pass, so that no ids travel.
    """
    sent = send_vocabulary(docs.sparkSession, vocabulary)

    def digests(texts: Texts, _: pa.RecordBatch) -> dict[str, object]:
        coder = vocabulary_of(sent)
        ids = coder.encode(strings_of(texts))
        numbers = pa.array(map(str, range(len(coder.strings)))).take(ids.flatten())
        written = pc.binary_join(pa.ListArray.from_arrays(ids.offsets, numbers), " ")
        sha = lambda column: [hashlib.sha256(value.as_buffer() or b"").hexdigest() for value in column]
        return {
            "n_tokens": pc.list_value_length(ids).cast(pa.int64()),
            "ids_sha256": sha(written),
            "decoded_sha256": sha(coder.decode(ids)),
        }

    return with_columns(docs, text, DIGESTS, digests)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the number of its tokens and digests of them and of their strings."""
    return token_digests(read_table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
