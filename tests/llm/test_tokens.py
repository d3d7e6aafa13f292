"""Byte-pair encoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytrace.llm import bpe
from tests.llm.rows import SCHEMA, odd_documents

TRICKY = [
    "don't we'll 's'st 'sabc ''s !'re x'r 'v 've'd",
    "ΣΑΣ Σ",
    "İİ é Ǻ",
    "x <|endoftext|> y",
    "12½³ a1b2\x85c\x1cd",
    # characters that Python's own tables do not assign
    "՘a՘՘ hi͸ Ꟗ'S",
    "'ll",
    "日本語テキスト \U0001f600‍\U0001f600",
]


def test_tokens_are_those_of_the_library(spark):
    dice = random.Random(1)
    signs = "'''stmdrevlLaAé1½!\n Σß\U0001f600́՘"
    mixed = ["".join(dice.choices(signs, k=dice.randrange(60))) for _ in range(400)]
    rows = [*odd_documents(), *enumerate([*TRICKY, *mixed], 1000)]
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"n_tokens": F.lit("x"), "other": F.lit(1)}).repartition(3)
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
    coder.encode_special_tokens = True

    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text in rows:
        ids = coder.encode(text or "", add_special_tokens=False).ids
        decoded = coder.decode(ids, skip_special_tokens=False)
        expected.append((doc_id, len(ids), sha(" ".join(map(str, ids))), sha(decoded)))
    found = bpe.token_digests(docs).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)
    assert bpe.token_digests(docs.limit(0)).count() == 0

    both = bpe.decode(bpe.encode(docs)).select("text", "token_ids", "decoded").collect()
    for text, ids, decoded in both:
        assert ids == coder.encode(text or "", add_special_tokens=False).ids
        assert decoded == coder.decode(ids, skip_special_tokens=False)


def test_lists_with_nulls_and_unknown_ids_decode(spark):
    rows = spark.createDataFrame([(None,), ([],), ([256, None, 10**6, -1, 257],)], "token_ids array<int>")
    assert [r.decoded for r in bpe.decode(rows).collect()] == ["", "", "!</w> \"</w>"]
