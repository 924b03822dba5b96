"""Files and folders named after values, and detector records, come back unchanged."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from corpusflow.plans.detector import attach_detector_output
from corpusflow.plans.posts import decode_posts, ingest_post_files
from corpusflow.plans.releases import read_release_files
from corpusflow.sources import files
from corpusflow.sources.tables import SCHEMAS, read_table

# Made-up names with characters that mean something in paths, addresses or patterns.
NAMES = ["sci.a", "a b", "a+b", "100%", "%41", "a/b", "_x", ".x", "..", "", "=", "k=v", "é 中 😀", "*?[a]{b,c}", "a:b", "a\\b", "a,b", "#1", " "]


def test_file_tree_comes_back(spark, tmp_path):
    contents = [b"", b"caf\xe9\r\n", bytes(range(256))]
    rows = [(name, i, content) for name in NAMES for i, content in enumerate(contents)]
    df = spark.createDataFrame(rows, "newsgroup string, post_id long, content binary")
    folder = str(tmp_path / "tree")
    files.write_files(df.select(F.concat_ws("/", files.path_name("newsgroup"), "post_id").alias("path"), "content"), folder)
    got = ingest_post_files(spark, folder, str(tmp_path / "out")).collect()
    assert sorted((r["newsgroup"], r["post_id"], r["text"], r["n_bytes"]) for r in got) == sorted(
        (name, i, content.decode("latin-1"), len(content)) for name, i, content in rows)


def test_plain_folder_names_stay(spark, tmp_path):
    for name in ("c++", "50%"):
        (tmp_path / "tree" / name).mkdir(parents=True)
        (tmp_path / "tree" / name / "notes").write_bytes(b"x")
    got = ingest_post_files(spark, str(tmp_path / "tree"), str(tmp_path / "out")).collect()
    assert sorted((r["newsgroup"], r["post_id"], r["file_name"]) for r in got) == [("50%", None, "notes"), ("c++", None, "notes")]


def test_empty_tree(spark, tmp_path):
    assert ingest_post_files(spark, str(tmp_path / "none"), str(tmp_path / "out")).count() == 0


def test_driver_does_not_look_at_every_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "binaryFiles", None)  # lists all files on the driver, one by one
    for name in ("1", "2", ".hidden", "_hidden"):
        (tmp_path / "a group").mkdir(exist_ok=True)
        (tmp_path / "a group" / name).write_bytes(name.encode())
    got = files.read_doc_files(spark, f"file://{tmp_path}").collect()
    assert sorted(map(tuple, got)) == [("a group", "1", "1", 1), ("a group", "2", "2", 1)]


def test_given_posts_come_back(spark, odd, tmp_path):
    posts = read_table(spark, odd, "posts")
    path = F.concat_ws("/", files.path_name("newsgroup"), "post_id")
    files.write_files(posts.select(path.alias("path"), "content"), str(tmp_path / "tree"))
    got = ingest_post_files(spark, str(tmp_path / "tree"), str(tmp_path / "out")).drop("file_name")
    wanted = decode_posts(posts).drop("file_name")
    assert got.exceptAll(wanted).count() == 0 and wanted.exceptAll(got).count() == 0


@pytest.mark.parametrize("split_bytes", ["64", "134217728"])
def test_lines_are_numbered_in_each_file(spark, tmp_path, split_bytes):
    texts = ["first", "", "  edges ", "\x85next\x1c", "é" * 70, "", "last"] * 5
    rows = [(name, i, text + "\n") for name in NAMES for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "name string, line long, text string")
    folder = str(tmp_path / "lines")
    files.write_files(df.select(files.path_name("name").alias("path"), "line", F.col("text").cast("binary").alias("content")), folder, ["line"])
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        got = read_release_files(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted(map(tuple, got)) == sorted((name, i, text.strip()) for name, i, text in rows)


def test_detector_records_come_back(spark, odd, tmp_path):
    kind = SCHEMAS["plot_entities"]["entities"].dataType.simpleString()
    # Made-up records: absent, empty and partly null values, and texts that need escapes.
    rows = [(1, None), (2, []), (3, [None]), (4, [(None,) * 5, (0, 3, 0.1 + 0.2, 'a "b"\n\r\\ 😀', "")]), (4, [])]
    df = spark.createDataFrame(rows, f"movie_id long, entities {kind}")
    for i, table in enumerate([df, read_table(spark, odd, "release_annotations")]):
        files.write_detector_records(table, str(tmp_path / str(i)))
        back = files.read_detector_records(spark, str(tmp_path / str(i)), table.schema)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, table.collect()))
    assert '"BeginOffset":0' in "".join(p.read_text() for p in (tmp_path / "0").glob("part-*"))


def test_word_vector_files_leave_out_words_with_white_space(spark, tmp_path):
    rows = [(0, "12", [0.1, -1e-30]), (1, "a b", [1.0, 1.0]), (2, "", [1.0, 1.0]), (3, "É’s", [float("nan"), 3e38]), (4, "a b", [1.0, 1.0])]
    df = spark.createDataFrame(rows, "word_id long, word string, vector array<float>")
    files.write_word_vectors(df, str(tmp_path / "vectors"))
    (part,) = (tmp_path / "vectors").glob("part-*")
    assert part.read_text(encoding="utf-8").startswith("2 2\n")
    back = files.read_word_vectors(spark, str(tmp_path / "vectors")).orderBy("word_id").collect()
    wanted = {r["word"]: r["vector"] for r in df.collect()}
    assert [(r["word_id"], r["word"], repr(r["vector"])) for r in back] == [(i, w, repr(wanted[w])) for i, w in enumerate(["12", "É’s"])]


def test_detector_output_finds_its_films(spark, tmp_path):
    # Made-up detector output: lines 0 to 3, a repeated delivery, and lines with one kind of record only.
    phrase, entity = (0, 2, 0.5, "ab"), (0, 2, 0.5, "ab", "PERSON")
    phrases = spark.createDataFrame([("f", 1, [phrase, phrase]), ("f", 0, []), ("f", 1, [phrase, phrase]), ("f", 2, [phrase])],
                                    f"file string, line long, key_phrases {SCHEMAS['plot_phrases']['key_phrases'].dataType.simpleString()}")
    entities = spark.createDataFrame([("f", 3, [entity]), ("f", 0, None), ("f", 1, [entity])],
                                     f"file string, line long, entities {SCHEMAS['plot_entities']['entities'].dataType.simpleString()}")
    files.write_detector_records(phrases, str(tmp_path / "phrases"))
    files.write_detector_records(entities, str(tmp_path / "entities"))
    lines = spark.createDataFrame([(0, 70), (1, 71), (2, 72), (3, 73)], "line long, movie_id long")
    got = attach_detector_output(spark, str(tmp_path / "phrases"), str(tmp_path / "entities"), lines, str(tmp_path / "out")).orderBy("line").collect()
    assert [(r["movie_id"], r["line"], r["key_phrases"], r["entities"]) for r in got] == [(70, 0, [], None), (71, 1, [phrase, phrase], [entity])]
