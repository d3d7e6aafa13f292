"""Ranked search against a plain loop over all documents."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skytrace.llm.lexical_search import search
from tests.llm.rows import SCHEMA, odd_documents, prose


def terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered))


def plain_search(docs, queries, best):
    counted = [(doc_id, terms(text)) for doc_id, text in docs]
    counted = [(doc_id, found) for doc_id, found in counted if found]
    count, total = len(counted), sum(found.total() for _, found in counted)
    held = Counter(term for _, found in counted for term in found)
    out = []
    for query, text in queries:
        scored = []
        for doc_id, found in counted:
            norm = 25 + 75 * found.total() * count // total
            score = 0
            for term, times in terms(text).items():
                if found[term]:
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * held[term] + 1)))
                    score += times * weight * (10**9 * found[term] // (1000 * found[term] + 8 * norm))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        scored.sort()
        out += [(query, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(scored[:best], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize(("shard_bytes", "bundle"), [(4 << 20, 1024), (2000, 3)])
def test_search_ranks_as_a_plain_loop_does(spark, shard_bytes, bundle):
    rows = odd_documents()
    texts = [prose(1, 30), prose(2, 10).upper(), "one ONE two", "", None, "?!", "nowhere", prose(305 + 500, 12), "ab é"]
    queries = [*enumerate(texts), (0, texts[0])]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumns({"term": F.lit(1), "score": F.lit("x")})
    asked = spark.createDataFrame(queries, "item_id bigint, text string")
    found = search(docs, asked, 7, shard_bytes=shard_bytes, bundle=bundle)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_search(rows, queries[:-1], 7)


def test_search_without_rows(spark):
    docs = spark.createDataFrame([(1, "a b")], SCHEMA)
    asked = spark.createDataFrame([(1, "a")], "item_id bigint, text string")
    assert search(docs.limit(0), asked).count() == 0
    assert search(docs, asked.limit(0)).count() == 0
