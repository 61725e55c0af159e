"""Chat templates, WARC derivatives, quality scores, benchmark leaks and the whole pipeline."""

from __future__ import annotations

import gzip

import numpy as np
import pytest
from odd_documents import odd_rows, table, words
from pyspark.sql import functions as F

import corpus_pipeline
from paddock.llm import chat_template, quality, warc
from paddock.llm.decontamination import find_leaks


def test_template_language():
    render = chat_template.compile_template("{% for m in all %}{{ m.a + '!' }}{% if loop.last or 1 == 2 %}{% generation %}end{% end %}{% else %}, {% end %}{% end %}")
    assert render({"all": [{"a": "x"}, {"a": "y"}]}) == ("x!, y!end", [(6, 9)])
    assert chat_template.compile_template("")({}) == ("", [])
    for source in ("{{ open('x') }}", "{{ a[0] }}", "{{ [i for i in a] }}", "{% for x in a %}", "{% end %}", "{% what %}"):
        with pytest.raises(SyntaxError):
            chat_template.compile_template(source)
    with pytest.raises(TypeError):
        chat_template.compile_template("{{ a.__class__ }}")({"a": "text"})


def test_conversations_are_read_back(spark):
    # Made-up turns, some of which imitate control strings.
    turns = [
        (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nhi"), (1, 0, "user", "<\\|im_end|> \\n"), (2, 0, None, None), (2, None, "assistant", "b"),
        (2, 1, "assistant", ""), (None, 0, "a\nb\\", "<"), (3, 0, "assistant", "|im_end|>"), (3, 0, "assistant", "|im_end|>"),
    ]
    conversations = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    found = {r.conv_id: r for r in chat_template.read_conversations(chat_template.format_conversations(conversations)).collect()}
    for conv in (1, 2, 3, None):
        own = sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1] is not None, t[1] or 0))
        assert [tuple(t) for t in found[conv].turns] == [(role or "", text or "") for _, _, role, text in own]
        assert found[conv].loss_text == "".join(text or "" for _, _, role, text in own if role == "assistant")
    assert chat_template.conversation_digests(conversations.limit(0)).count() == 0


def test_derived_records_refer_to_their_response(spark):
    page = "<html><head><title>A &amp; B</title><script>no()</script></head><body><p>One<br>two</p><a href='/x'>link</a></body></html>"
    head = "HTTP/1.1 200 OK\r\nContent-Type: {}\r\n\r\n"
    blocks = [
        head.format("text/html; charset=utf-8").encode() + page.encode(), head.format("image/png").encode() + b"\x89PNG", None, b"no header",
        head.format("text/html\r\nContent-Encoding: gzip").encode() + gzip.compress(page.encode()), head.format("text/html; charset=odd").encode() + b"\xff<b>x",
    ]
    rows = [(i, f"<urn:r:{i}>", "http://a.example/", "2024-01-01T00:00:00Z", b, "x") for i, b in enumerate(blocks)]
    responses = spark.createDataFrame(rows, "page_id long, record_id string, target_uri string, date string, block binary, type string")
    found = {(r.page_id, r.type): r for r in warc.derive_records(responses).collect()}
    texts = {i: bytes(r.block).decode() for (i, kind), r in found.items() if kind == "conversion"}
    assert texts == {0: "A & B\nOne\ntwo\nlink", 2: "", 3: "no header", 4: "A & B\nOne\ntwo\nlink", 5: "�x"}
    assert {i for i, kind in found if kind == "metadata"} == set(range(6))
    record = found[0, "conversion"]
    assert record.headers["WARC-Refers-To"] == "<urn:r:0>"
    assert record.headers["WARC-Source-Payload-Digest"] == warc.digest(page.encode())
    assert "outlink: /x" in bytes(found[0, "metadata"].block).decode()
    assert warc.derive_records(responses.limit(0)).count() == 0


def labelled(spark):
    """Documents of which some are shouted and some hold the made-up insult "grubnik"; the first 300 are labelled."""
    texts, labels = [], []
    for i in range(400):
        text, kind = words(1000 + i, 60), i % 5
        texts.append((i, text.upper() if kind == 0 else text.replace(" ", " grubnik ", 2) if kind == 1 else text))
        if i < 300:
            labels.append((i, int(kind != 0), int(kind == 1)))
    return texts, spark.createDataFrame([*labels, (None, 1, 1), (5000, None, None)], "doc_id long, quality int, toxic int")


def test_a_fit_that_starts_far_too_sure_settles():
    odds, good = np.array([[-30.0], [-28.0], [25.0], [30.0], [29.0], [-29.0]] * 20), np.array([0, 0, 0, 1, 1, 1] * 20)
    slope, constant = quality._logistic(odds, good, towards=[1])
    # Of either sign, two in three are right: odds of two to one.
    assert 28 * slope == pytest.approx(np.log(2), abs=0.1) and abs(constant) < 0.1


def test_quality_on_documents_without_labels(spark):
    texts, labels = labelled(spark)
    found = {r.doc_id: r.keep for r in quality.score_quality(spark, table(spark, texts), labels).collect()}
    right = sum(found[i] == (i % 5 > 1) for i in range(300, 400))
    assert right >= 95
    odd = table(spark, odd_rows()).withColumn("source", F.lit(None).cast("string"))
    assert quality.score_quality(spark, odd.unionByName(table(spark, texts)), labels).count() == len(odd_rows()) + 400
    untrained = quality.score_quality(spark, odd, labels.limit(0)).collect()
    assert all(r.keep and r.quality_score is None for r in untrained)


def test_leaks_are_found_where_they_stand(spark):
    item, short = words(50, 40), "how now brown"
    near = item.split()
    near[1] = "other"
    rows = odd_rows() + [(300, words(51, 33) + " " + item.upper().replace("É", "é") + " " + words(52, 9)), (301, " ".join(near)), (302, " ".join(item.split()[:15])), (303, f"say {short} cow")]
    benchmark = spark.createDataFrame([(1, item, 0), (2, None, 0), (3, "", 0), (4, short, 0), (5, words(53, 20), 0)], "item_id long, text string, doc_id long")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(spark, table(spark, rows), benchmark).collect()}
    assert set(found) == {(300, 1), (301, 1), (303, 4)}
    assert (found[300, 1].first_word, found[300, 1].n_words, found[300, 1].similarity) == (33, 40, 1.0)
    assert find_leaks(spark, table(spark, []), benchmark).count() == 0
    assert find_leaks(spark, table(spark, rows), benchmark.limit(0)).count() == 0


def test_edited_copies_of_widespread_items_are_leaks(spark):
    item, stock = words(70, 60), words(71, 45)
    edited = item.split()
    edited[30] = "other"
    rows = [(i, item if i % 3 == 0 else words(100 + i, 80)) for i in range(60)] + [(60, " ".join(edited)), (61, f"{stock} {words(72, 5)}")]
    benchmark = spark.createDataFrame([(1, item), (2, item), *((i, f"{stock} {words(200 + i, 5)}") for i in range(3, 40))], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(spark, table(spark, rows), benchmark).collect()}
    assert set(found) == {(i, item_id) for i in [*range(0, 60, 3), 60] for item_id in (1, 2)}
    assert 0.8 < found[60, 1] < 0.9


def test_cut_items_are_leaks(spark):
    item = words(80, 50).split()
    rows = [(1, " ".join(item[:-1])), (2, " ".join(item[3:])), (3, " ".join(item[:30]))]
    benchmark = spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")
    found = {r.doc_id: (r.first_word, r.n_words, round(r.similarity, 6)) for r in find_leaks(spark, table(spark, rows), benchmark).collect()}
    assert found == {1: (0, 49, round(45 / 46, 6)), 2: (0, 47, round(43 / 46, 6))}


def test_leaks_without_an_id_are_dropped(spark, tmp_path):
    item, clean = words(90, 30), words(91, 30)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [(None, item), (None, clean), (0, clean), (1, item)])
    left = corpus_pipeline.drop_leaks(spark, docs, str(tmp_path))
    assert sorted((r.doc_id is None, r.text) for r in left.collect()) == [(False, clean), (True, clean)]


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    texts, labels = labelled(spark)
    item, passage = words(60, 30), words(61, 60)
    added = [(500, texts[2][1]), (501, words(62, 50) + " " + item), (502, words(63, 50) + " " + passage), (503, passage + " " + words(64, 50)), (504, None)]
    # A copy without an id, and two different documents of one id.
    added += [(None, texts[2][1]), (505, words(65, 50)), (505, words(66, 50))]
    documents = table(spark, texts + added).withColumn("keep", F.lit("z")).withColumn("n_words", F.lit(7))
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = documents
    for _, stage in corpus_pipeline.STAGES[1:4]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        assert {(r["keep"], r.n_words, r["kept"], r["chunk"]) for r in docs.collect()} == {("z", 7, "y", "x")}
    left = {r.doc_id: r.text for r in docs.collect()}
    assert set(left) == {i for i, _ in texts + added} - {500, 501, None} and docs.where("doc_id = 505").count() == 2
    assert left[502].endswith(passage) and left[503] == words(64, 50)
    encoded = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    good = {i for i, _ in texts if i % 5 > 1}
    assert len(good & set(encoded)) >= 0.95 * len(good) and len(set(encoded) - good - {502, 503, 504, 505}) <= 0.05 * len(good)


def test_pipeline_of_no_documents(spark, tmp_path):
    _, labels = labelled(spark)
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    table(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, words(60, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_few_labels_train_a_classifier(spark):
    texts, labels = labelled(spark)
    few = labels.where("doc_id < 35")
    scores = {r.doc_id: r.quality_score for r in quality.score_quality(spark, table(spark, texts), few).collect()}
    good, bad = ([scores[i] for i, _ in texts if (i % 5 > 1) == kind] for kind in (True, False))
    assert sum(good) / len(good) > sum(bad) / len(bad) + 0.2


def test_numbered_copies_are_packed_tightly(spark):
    docs = table(spark, [(i, words(i, 40)) for i in range(200)])
    rows = corpus_pipeline._numbered(spark, docs, "packed")
    assert all(f.endswith(".zstd.parquet") for f in rows.inputFiles())
    assert rows.select(corpus_pipeline.ROW).distinct().count() == 200
