"""Quality rules, decontamination, personal data, packing and the classifiers."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from skytrace.llm import decontamination, disclosure, language, packing, quality_model, quality_rules
from tests.llm.rows import SCHEMA, odd_documents, prose


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(odd_documents(), SCHEMA).repartition(3)


def test_quality_rules(spark, docs):
    symbols = "#*$ " * 3 + prose(3, 30)
    rows = quality_rules.judge(docs.unionAll(spark.createDataFrame([(900, symbols)], SCHEMA)).withColumn("ratio", F.lit("old")))
    found = {r.doc_id: r for r in rows.collect()}
    assert rows.count() == len(odd_documents()) + 1
    assert all(found[i].kept for i in (5, 20, 200, 300))
    assert not any(found[i].kept for i in (400, 401, 402, 403, 405, 407))
    assert found[407].n_repeat_words == found[407].n_words == 3000
    assert found[900].n_symbols == 9 and found[400].n_words == 0
    lines = quality_rules.judge(spark.createDataFrame([(1, "a b\n\n \na b\nA b\na b\n")], SCHEMA)).first()
    assert lines.n_dup_lines == 2
    random_text = "".join(map(chr, np.random.default_rng(1).integers(33, 0x2000, 4000)))
    assert not quality_rules.judge(spark.createDataFrame([(1, " ".join(re.findall(".{9}", random_text)))], SCHEMA)).first().kept


REAL_TEXTS = [
    *(f"/usr/share/common-licenses/{name}" for name in ("GPL-3", "LGPL-2.1", "Apache-2.0")),
    "/usr/share/gnupg/help.ru.txt",
    "/usr/share/vim/vim90/tutor/tutor.uk.utf-8",
]


@pytest.mark.parametrize("path", REAL_TEXTS)
def test_real_prose_passes_the_quality_rules(spark, path):
    if not os.path.exists(path):
        pytest.skip(f"no {path}")
    with open(path, encoding="utf-8") as file:
        text = file.read()
    assert quality_rules.judge(spark.createDataFrame([(1, text)], SCHEMA)).first().kept


def test_texts_that_repeat_every_word_fail(spark):
    # made-up repetition that no window of words shows twice
    rows = [(size, " ".join(" ".join([word] * 5) for word in prose(size, size).split())) for size in (20, 60, 300, 1200)]
    found = quality_rules.judge(spark.createDataFrame(rows, SCHEMA)).collect()
    assert not any(r.base_failed or r.kept for r in found)


ITEMS = [(1, prose(50, 30)), (2, prose(51, 12)), (3, "Short item"), (4, prose(50, 30)), (5, ""), (6, None), (None, prose(52, 20)), (7, "lone")]


def brute_hits(text, window=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    mine, hit, items = words(text), set(), set()
    for item, body in ITEMS:
        parts = words(body)
        size = min(window, len(parts))
        for i in range(len(parts) - size + 1) if parts and item is not None else ():
            for j in range(len(mine) - size + 1):
                if mine[j : j + size] == parts[i : i + size]:
                    hit |= set(range(j, j + size))
                    items.add(item)
    return len(mine), len(hit), sorted(items)


@pytest.mark.parametrize("block_bytes", [1 << 20, 150])
def test_benchmark_items_are_found(spark, block_bytes):
    passage = " ".join(prose(50, 30).split(" ")[5:20])
    texts = [prose(60, 40), f"{prose(61, 20)} {passage.upper()}!! {prose(62, 9)}", "a SHORT, item here", None, "", "lone", prose(51, 12), prose(52, 20)]
    rows = spark.createDataFrame(list(enumerate(texts)), SCHEMA).withColumn("items", F.lit("clash"))
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = decontamination.find_items(rows, items, block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, sum(h.end - h.begin for h in r.hits), sorted(r["items"])) for r in found.collect()}
    assert got == {i: brute_hits(text) for i, text in enumerate(texts)}
    clean = {r.doc_id: r.text for r in decontamination.without_items(rows, items).collect()}
    assert clean[0] == texts[0] and clean[3] is None and clean[4] == ""
    assert brute_hits(clean[1])[1] == 0 and clean[1].startswith(prose(61, 20)) and clean[1].endswith(prose(62, 9))
    assert 6 not in clean
    assert clean[2].split() == ["a", "here"]
    assert decontamination.find_items(rows, items.limit(0)).where(F.size("hits") > 0).isEmpty()


# Made-up personal data.
PERSONAL = (
    "Write to ann.lee@mail.example.com or +1 (555) 010-7788, server 10.0.0.255 not 10.0.0.256, "
    "card 4111 1111 1111 1111 not 4111 1111 1111 1112. é bob@x"
)


def test_personal_data(spark):
    rows = [(1, PERSONAL), (2, None), (3, ""), (4, "a." * 20_000), (5, "1 " * 20_000), (1, PERSONAL), (6, "@" * 99 + "+1" * 5000)]
    found = disclosure.find_personal_data(spark.createDataFrame(rows, SCHEMA))
    got = {r.doc_id: [(r.text[s.start : s.end], s.kind) for s in r.spans] for r in found.collect()}
    assert got[1] == [("ann.lee@mail.example.com", 0), ("+1 (555) 010-7788", 3), ("10.0.0.255", 1), ("4111 1111 1111 1111", 2)]
    assert got[2] == got[3] == got[4] == got[5] == []
    clean = disclosure.sanitise(spark.createDataFrame(rows[:3], SCHEMA)).collect()
    assert clean[0].text.startswith("Write to [EMAIL] or [PHONE], server [IP] not 10.0.0.256, card [CARD] not 4111")
    assert clean[1].text is None and clean[2].text == ""


def test_terms_that_disclose(spark):
    # made-up people: "Zanzibar" stands only beside one address, "office" beside all
    rows = [(i, f"{prose(i, 8)} Zanzibar office ann@mail.example.com {prose(40 + i, 12)}") for i in range(4)]
    rows += [(10 + i, f"{prose(70 + i, 8)} office p{i}@mail.example.com {prose(90 + i, 9)}") for i in range(40)]
    found = {r.doc_id: r for r in disclosure.sanitise(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert all("[TERM] office [EMAIL]" in found[i].text for i in range(4))
    assert all("office [EMAIL]" in found[10 + i].text and "[TERM]" not in found[10 + i].text for i in range(40))


def test_terms_far_from_the_value_and_in_copied_texts(spark):
    # made-up people: "Zanzibar" stands only in texts with one address, far from it, and one text has many copies
    rows = [(i, f"Zanzibar {prose(i, 40)} ann@mail.example.com {prose(40 + i, 40)} ZANZIBAR") for i in range(5)]
    rows += [(100 + i, rows[0][1]) for i in range(60)]
    rows += [(200 + i, f"{prose(300 + i, 12)} p{i}@mail.example.com") for i in range(60)]
    found = {r.doc_id: r.text for r in disclosure.sanitise(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(found) == len(rows)
    for i in (*range(5), *range(100, 160)):
        assert found[i].startswith("[TERM] ") and found[i].endswith(" [TERM]") and "[EMAIL]" in found[i]
    assert not any("[TERM]" in found[200 + i] for i in range(60))


def test_packing(spark, docs):
    packed = packing.pack(docs).toPandas()
    ends = {}
    for row in packed.sort_values(["sequence_id", "offset"]).itertuples():
        assert row.offset == ends.get(row.sequence_id, 0)
        ends[row.sequence_id] = row.offset + row.length
    assert max(ends.values()) <= packing.CAPACITY
    assert len(ends) <= -(-packed.length.sum() // packing.CAPACITY) + 1
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    coder.encode_special_tokens = True
    assert (packed.doc_id == 0).sum() == 2
    for doc_id, text in odd_documents():
        if not doc_id:
            continue
        ids = np.array([*coder.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        pieces = packed[packed.doc_id == doc_id].sort_values("piece")
        assert [zlib.crc32(ids[p.start : p.start + p.length]) for p in pieces.itertuples()] == pieces.ids_crc32.tolist()
        assert pieces.length.sum() == len(ids) and set(pieces.length[1:]) <= {packing.CAPACITY}
    assert packing.pack(docs.limit(0)).count() == 0


def test_plan_uses_every_piece_once():
    histogram = np.random.default_rng(3).integers(0, 50, packing.CAPACITY + 1)
    histogram[0] = 0
    runs, count = packing.plan(histogram)
    total = int((histogram * np.arange(len(histogram))).sum())
    # no sequence holds two pieces of more than half its length
    alone = int(histogram[packing.CAPACITY // 2 + 1 :].sum())
    assert count <= 1.02 * max(total / packing.CAPACITY, alone)
    assert set(runs[:, 0]) == set(np.flatnonzero(histogram))


def test_classifiers_on_held_out_texts(spark, sf001):
    documents = spark.read.parquet(f"{sf001}/documents.parquet")
    known = language.document_languages(spark, sf001).join(documents.select("doc_id", "lang"), "doc_id").where("held_out")
    assert known.where("lang_pred = lang").count() >= 0.97 * known.count()
    scored = quality_model.document_scores(spark, sf001).join(spark.read.parquet(f"{sf001}/labels.parquet"), "doc_id").where("held_out")
    assert scored.where("predicted = quality").count() >= 0.95 * scored.count()


def test_classifiers_on_odd_rows(spark, docs):
    texts = [(i, prose(i, 30), "xx") for i in range(20)] + [(20 + i, "zu der die und " * 9, "yy") for i in range(20)]
    model = language.learn_languages(spark.createDataFrame(texts, f"{SCHEMA}, lang string"))
    found = {r.doc_id: r for r in language.identify(docs.withColumn("score", F.lit(1)), model).collect()}
    assert found[5].lang_pred == "xx" and found[400].lang_pred == found[402].lang_pred == "und"
    assert all(0 <= r.score <= 1 for r in found.values())
    none = language.learn_languages(spark.createDataFrame([], f"{SCHEMA}, lang string"))
    assert {r.lang_pred for r in language.identify(docs, none).collect()} == {"und"}
    nothing = quality_model.learn_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert {r.score for r in quality_model.score_quality(docs, nothing).collect()} == {0.0}


def test_spaces_take_several_pieces_of_one_length():
    histogram = np.zeros(2049, dtype=np.int64)
    histogram[[1048, 300]] = 100, 300
    runs, sequences = packing.plan(histogram)
    assert sequences == 100 and len(runs)
