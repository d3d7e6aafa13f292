"""Near duplicates and repeated passages against brute force."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import skytrace.llm.near_duplicates as near_duplicates_module
from skytrace.llm.components import components
from skytrace.llm.near_duplicates import near_duplicates
from skytrace.llm.repeats import earlier_matches, without_repeats
from tests.llm.rows import SCHEMA, odd_documents, prose


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def classes(rows):
    sets = [shingle_set(text) for _, text in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                root[find(i)] = find(j)
    names = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            names[find(i)] = min(names.get(find(i), doc_id), doc_id)
    return Counter((doc_id, len(sets[i]), names.get(find(i))) for i, (doc_id, _) in enumerate(rows))


def test_near_duplicates(spark):
    rows = odd_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5).withColumns({"key": F.lit(1), "size": F.lit("x")})
    assert Counter(map(tuple, near_duplicates(docs).collect())) == classes(rows)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_pages_of_one_template_are_not_compared(spark, monkeypatch):
    compared = []
    linked = near_duplicates_module.linked
    monkeypatch.setattr(
        near_duplicates_module, "linked", lambda pairs, *rest: compared.append(pairs.count()) or linked(pairs, *rest)
    )
    # 85 % of each page is the template, which makes two pages similar by 74 %
    page = prose(1, 170)
    docs = spark.createDataFrame([(i, f"{page} {prose(50 + i, 30)}") for i in range(300)], SCHEMA).repartition(4)
    found = near_duplicates_module.near_duplicates(docs).collect()
    assert all(row.doc_id == row.component_id for row in found) and len(found) == 300
    assert sum(compared) < 300


def test_components_of_a_chain_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 102), (102, 100), (7, 7), (200, 200)]
    found = dict(map(tuple, components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100, 102: 100}


def kept_bytes(rows, length=50):
    """Brute force: all strings with the smallest id they start in."""
    last = float("inf")
    first = {}
    for doc_id, text in rows:
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            piece = data[i : i + length]
            first[piece] = min(first.get(piece, last), last if doc_id is None else doc_id)
    out = []
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < (last if doc_id is None else doc_id):
                gone[i : i + length] = b"\1" * length
        out.append((doc_id, len(data), sum(gone), bytes(b for b, g in zip(data, gone, strict=True) if not g)))
    return Counter(out)


def test_repeats(spark):
    rows = [row for row in odd_documents() if row[0] != 406]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(4).withColumns({"bucket": F.lit(1), "kind": F.lit(2)})
    found = without_repeats(docs)
    got = Counter(
        (r.doc_id, r.n_bytes, sum(s.end - s.begin for s in r.spans), bytes(r.kept)) for r in found.collect()
    )
    assert got == kept_bytes(rows)
    assert without_repeats(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="length"):
        without_repeats(docs, length=10)


def test_longest_matches_look_at_smaller_owners_only():
    data = np.frombuffer(b"banana_band_banana", np.uint8)
    suffix = np.arange(11)
    owner = np.where(suffix < 7, 1, 0)
    found = earlier_matches(data, suffix, owner, 3)
    assert found.tolist() == [3, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0]
