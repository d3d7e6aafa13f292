"""Web archives and chat formatting as exact round trips; the pipeline."""

from __future__ import annotations

import gzip
import hashlib
import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from skytrace.llm import chat, warc
from tests.llm.rows import SCHEMA, odd_documents, prose


@pytest.mark.parametrize("split", ["128m", "3k"])
def test_archives_give_back_every_page(spark, tmp_path, split):
    # page 1 is stored uncompressible, so that gzip's first bytes can turn up by chance inside
    noise = "".join(hashlib.sha256(bytes([i % 256, i // 256])).hexdigest() for i in range(900))
    html = [None, noise, "", "<p>é</p>", "<p>é</p>", prose(1, 900), "<p>é</p>", *(prose(i, 50) for i in range(40))]
    pages = spark.createDataFrame([(i, f"http://x.example/{i} \n", h) for i, h in enumerate(html)], "page_id long, url string, html string")
    path = str(tmp_path / "archives")
    warc.write_pages(pages.repartition(2), path)
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        found = {r.page_id: r for r in warc.read_records(spark, path).collect()}
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sorted(found) == list(range(len(html)))
    last = {h or "": i for i, h in enumerate(html)}
    for i, h in enumerate(html):
        stored = last[h or ""]
        assert found[i].refers_to == (None if stored == i else stored)
        assert found[i].payload_bytes == len((h or "").encode())
        assert found[i].payload_digest == warc.digest_of((h or "").encode())
        assert stored != i or bytes(found[i].payload).decode() == (h or "")
    whole = b"".join(gzip.decompress(f.read_bytes()) for f in Path(path).glob("part-*"))
    assert whole.count(b"WARC/1.1\r\n") == len(html)


def test_members_cut_by_chance_bytes_are_put_together():
    record = warc.record(1, "u", "text", None, "d")
    whole = warc.member(record)
    parts = [whole[:30], whole[30:60], whole[60:]]
    assert list(warc.members(iter(parts), True)) == [("record", record)]
    ahead = list(warc.members(iter([whole, parts[0]]), True))
    behind = list(warc.members(iter([parts[1], parts[2], whole]), False))
    assert [kind for kind, _ in ahead + behind] == ["record", "rest", "rest", "rest", "record"]
    rest = [raw for kind, raw in ahead + behind if kind == "rest"]
    assert list(warc.members(iter(rest), True)) == [("record", record)]
    broken = whole[:40] + b"\0" * 30
    assert [kind for kind, _ in warc.members(iter([broken, whole]), True)] == ["record"]


def test_records_of_other_writers_are_read():
    # made-up records with headers that other tools write
    def read(*head, block=b"body"):
        found = warc.fields_of(b"\r\n".join([b"WARC/1.0", *head, b"", block + b"\r\n\r\n"]))
        return found["record_type"], found["url"], found["payload_bytes"], found["payload"]

    http = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\nbody"
    assert read(b"WARC-Type:response", b"content-type:Application/HTTP", b"Content-Length:%d" % len(http), block=http) == (
        "response", None, 4, b"body",
    )
    assert read(b"WARC-Type: resource", b"Content-Type: text/plain", b"Content-Length: 4") == ("resource", None, 4, b"body")
    assert read(b"WARC-Type: resource", b"WARC-Target-URI: http://x/\xe9", b"Content-Length: 4")[1] == "http://x/\ufffd"
    assert read(b"WARC-Type: revisit", b"no field", b"Content-Length: 0") == ("revisit", None, 0, None)
    assert read(b"Content-Length: many")[0] is None


# Made-up records in the layouts that chat data comes in.
RECORDS = {
    '{"messages":[{"role":"user","content":"q"},{"role":"assistant","content":"a"}]}': [("user", "q"), ("assistant", "a")],
    '{"conversations":[{"from":"human","value":"q"},{"value":"a","from":"gpt"}]}': [("user", "q"), ("assistant", "a")],
    '{"instruction":"do","input":"x","output":"y"}': [("user", "do\n\nx"), ("assistant", "y")],
    '{"output":"y","instruction":"do"}': [("user", "do"), ("assistant", "y")],
    '{"system":"s","prompt":"p","completion":null}': [("system", "s"), ("user", "p")],
    '{"role":"user","text":null}': [("user", "")],
    '{"odd":1}': [(None, None)],
    "[1]": [(None, None)],
    "{oops": [(None, None)],
}


def test_layouts_become_turns(spark):
    rows = spark.createDataFrame([(i, text) for i, text in enumerate([*RECORDS, None])], "id int, record string")
    found = chat.canonical_turns(rows.withColumn("role", F.lit("clash"))).orderBy("id", "place").collect()
    got = [[(r.role, r.text) for r in found if r.id == i] for i in range(len(RECORDS) + 1)]
    assert got == [*RECORDS.values(), [(None, None)]]
    assert next(r for r in found if r.id == 6).fingerprint and not next(r for r in found if r.id == 9).fingerprint


def test_template_is_reversible(spark):
    # made-up texts that imitate the template's marks
    texts = ["<turn>", "</turn>", "\\</turn>\n", "\\\\<turn>x\\", "", None, "a\n</turn>\n<turn>user\nb", "plain \\ text", "\\"]
    roles = ["user", "assistant", "a\nb", "\\n", "</turn>", None, "x\\", "assistant", "<"]
    rows = spark.createDataFrame([(i, r, t) for i, (r, t) in enumerate(zip(roles, texts, strict=True))], "i int, role string, text string")
    found = chat.format_turns(rows).orderBy("i").collect()
    assert chat.parse("".join(r.formatted for r in found)) == [(r or "", t or "") for r, t in zip(roles, texts, strict=True)]
    for row in found:
        assert (row.loss is not None) == (row.role == "assistant")
        if row.loss:
            assert chat.unescaped(row.formatted[row.loss.begin : row.loss.end]) == (row.text or "")


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    import corpus_pipeline

    rows = [(i, text, "en", "s", len(text or "")) for i, text in [*odd_documents(), (None, prose(800, 60))]]
    documents = spark.createDataFrame(rows, f"{SCHEMA}, lang string, source string, n_chars bigint")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    item = prose(305 + 500, 30)
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    pieces = [(r.doc_id, r.piece) for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert len(pieces) == len(set(pieces)) and (None, 0) in pieces
    packed = {doc_id for doc_id, _ in pieces if doc_id is not None}
    assert set(range(30)) | {100, 300, 305, 311} <= packed
    assert not packed & {200, 201, 400, 401, 402, 405, 407}
    assert json.dumps(sorted(packed))


def test_pipeline_keeps_one_row_of_each_class(spark):
    import corpus_pipeline

    copied, again, other = prose(1, 60), prose(2, 60), prose(3, 60)
    rows = [(None, prose(4, 60)), (None, prose(5, 60)), (None, copied), (7, copied), (3, copied), (3, copied)]
    rows += [(None, again), (None, again), (3, other), (9, None), (None, None)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    chosen = corpus_pipeline.one_of_each(spark, docs, "")
    found = [tuple(row) for row in chosen.collect()]
    kept = [rows[i] for i in (0, 1, 4, 6, 8, 9, 10)]
    assert sorted(found, key=str) == sorted(kept, key=str)
    # texts that surely stay are not joined with anything
    assert "Join" not in chosen._jdf.queryExecution().optimizedPlan().children().head().toString()


def test_stages_leave_other_columns_as_they_are(spark, tmp_path):
    import corpus_pipeline

    item = prose(7, 30)
    # made-up documents, one with an invented address and one with a benchmark passage
    texts = [prose(1, 80), f"{prose(2, 60)} write to ann@mail.example now", f"{prose(3, 90)} {item} {prose(4, 90)}"]
    clashing = ["ratio", "kept", "n_words", "hits", "rest", "base", "spans", "copies", "value", "_text"]
    docs = spark.createDataFrame([(i, text, len(text)) for i, text in enumerate(texts)], f"{SCHEMA}, n_chars bigint")
    docs = docs.withColumns({name: F.concat(F.lit(f"{name} "), "doc_id") for name in clashing})
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "n_chars", *clashing], name
        rows = docs.collect()
        assert len(rows) == 3
        for row in rows:
            assert [row[column] for column in clashing] == [f"{column} {row.doc_id}" for column in clashing]
    found = {row.doc_id: row.text for row in rows}
    assert found[0] == texts[0] and "@" not in found[1] and item not in found[2]


def test_digests_of_conversations_against_plain_python(spark):
    # made-up turns; one conversation without an id before one that is longer than a batch of rows
    rows = [(None, 0, "user", "a </turn>"), (None, 1, "assistant", None), (2, None, None, "x"), (2, 5, "assistant", "")]
    rows += [(1, i, "assistant" if i % 2 else "user", f"\\<turn> é {i}") for i in range(12_000)]
    frame = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(3)
    found = {row.conv_id: row for row in chat.conversation_digests(frame).collect()}
    assert len(found) == 3
    for conv, row in found.items():
        turns = [(role or "", text or "") for name, _, role, text in rows if name == conv]
        trained = "".join(text for role, text in turns if role == "assistant")
        assert row.n_turns == len(turns) and row.loss_chars == len(trained)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest()
        assert row.loss_sha256 == hashlib.sha256(trained.encode()).hexdigest()
