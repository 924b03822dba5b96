"""Round trips through the file formats, with quotes, line breaks and latin-1 bytes."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.sources import files
from corpusflow.sources.tables import SCHEMAS


def test_csv_round_trip(spark, tmp_path):
    rows = [(1, 'He said "hi", then left'), (2, "two\nlines"), (3, ""), (4, None)]
    df = spark.createDataFrame(rows, "id int, text string")
    files.write_csv(df, str(tmp_path / "out"), header=True)
    back = files.read_csv(spark, str(tmp_path / "out"), schema=df.schema, multiline=True)
    got = sorted((r["id"], r["text"]) for r in back.collect())
    assert got[:2] == [(1, 'He said "hi", then left'), (2, "two\nlines")]
    assert got[3] == (4, None)


def test_tsv(spark, tmp_path):
    p = tmp_path / "films.tsv"
    p.write_text("1\t/m/x\tName \n2\t/m/y\tOther\n", encoding="utf-8")
    schema = T.StructType([T.StructField("movie_id", T.LongType()), T.StructField("freebase_id", T.StringType()),
                           T.StructField("name", T.StringType())])
    got = sorted(map(tuple, files.read_tsv(spark, str(p), schema).collect()))
    assert got == [(1, "/m/x", "Name "), (2, "/m/y", "Other")]


def test_doc_lines_round_trip(spark, tmp_path):
    docs = [(i, f"doc {i}\nwith a break\r and more  ") for i in range(500)]
    df = spark.createDataFrame(docs, "k long, text string")
    files.write_doc_lines(df, "text", str(tmp_path / "lines"), order_col="k")
    back = files.read_doc_lines(spark, str(tmp_path / "lines"))
    by_file = {}
    for r in back.collect():
        by_file.setdefault(r["file"], []).append((r["line"], r["text"]))
    texts = []
    for f in sorted(by_file):
        lines = sorted(by_file[f])
        assert [n for n, _ in lines] == list(range(len(lines)))
        texts += [t for _, t in lines]
    assert texts == [f"doc {i} with a break  and more" for i in range(500)]


def test_doc_files_latin1(spark, tmp_path):
    for group, name, data in [("sci.a", "1", "caf\xe9 ok".encode("latin-1")), ("sci.a", "2", b"x\r\ny"),
                              ("rec.b", "3", bytes([0xff, 0x41]))]:
        d = tmp_path / "posts" / group
        d.mkdir(parents=True, exist_ok=True)
        (d / name).write_bytes(data)
    got = sorted(map(tuple, files.read_doc_files(spark, str(tmp_path / "posts")).collect()))
    assert got == [("rec.b", "3", "\xffA", 2), ("sci.a", "1", "caf\xe9 ok", 7), ("sci.a", "2", "x\r\ny", 4)]


def test_annotations_json(spark, tmp_path):
    p = tmp_path / "ann.json"
    p.write_text('{"movie_id": 1, "entities": [{"begin_offset": 0, "end_offset": 3, "score": 0.5, '
                 '"text": "Kim", "type": "PERSON"}]}\n{"movie_id": 2, "entities": []}\n', encoding="utf-8")
    got = files.read_annotations(spark, str(p), SCHEMAS["plot_entities"]).orderBy("movie_id").collect()
    assert got[0]["entities"][0]["text"] == "Kim" and got[1]["entities"] == []


def test_word_vectors_round_trip(spark, tmp_path):
    rows = [(0, "the", [0.5, -1.0, 2.0]), (1, "café", [0.0, 0.0, 0.0]), (2, "it's", [1.25, 3.0, -0.5])]
    df = spark.createDataFrame(rows, "word_id long, word string, vector array<float>")
    files.write_word_vectors(df, str(tmp_path / "vec"))
    back = files.read_word_vectors(spark, str(tmp_path / "vec")).orderBy("word_id").collect()
    assert [(r["word_id"], r["word"], r["vector"]) for r in back] == rows


def test_ingest_post_files(spark, tmp_path):
    from corpusflow.plans.posts import ingest_post_files
    # Made-up newsgroup files for the test.
    d = tmp_path / "raw" / "sci.test"
    d.mkdir(parents=True)
    (d / "100").write_bytes("Subject: x\n\nna\xefve body".encode("latin-1"))
    got = ingest_post_files(spark, str(tmp_path / "raw"), str(tmp_path / "out")).collect()
    assert [(r["newsgroup"], r["file_name"], r["text"], r["n_bytes"]) for r in got] == [
        ("sci.test", "100", "Subject: x\n\nna\xefve body", 22)]


def test_vocabulary_file_keeps_term_order(spark, tmp_path):
    from corpusflow.plans.posts import write_vocabulary
    terms = [(i, f"t{i * 7919 % 500}") for i in range(500)]
    write_vocabulary(spark.createDataFrame(terms[::-1], "term_id int, term string").repartition(6), str(tmp_path / "vocab"))
    (part,) = (tmp_path / "vocab").glob("part-*")
    assert part.read_text().splitlines() == [term for _, term in terms]
