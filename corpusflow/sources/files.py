"""File readers and writers for the formats the jobs exchange.

* CSV with a header, and headerless TSV with caller-given column names.
* Text files with one document per line, numbered per file from 0.
* Folders of raw files, one latin-1 document per file, grouped by folder.
* JSON lines of nested detector output, read with a declared schema.
* Word vector text files: a header line, then a word and its floats per line.

Line numbers never come from a global ``row_number``: each input split
numbers its own rows, and offsets of the splits within a file (one value per
split) are summed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from corpusflow.functions import text as tx


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, multiline: bool = False) -> DataFrame:
    """CSV with a header row; doubled quotes inside quoted fields are read as quotes.

    ``multiline`` allows line breaks inside quoted fields, which makes each
    file one split, so it is off unless asked for.
    """
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", multiline)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", True)
    return reader.csv(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Tab-separated values without a header, columns named and typed by ``schema``."""
    return spark.read.schema(schema).option("sep", "\t").option("escape", '"').csv(path)


def read_doc_lines(spark: SparkSession, path: str, strip: bool = True) -> DataFrame:
    """(file, line, text): one document per line, ``line`` 0-based within its file."""
    raw = spark.read.text(path).select(
        F.col("value").alias("text"), F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("_mid"))
    in_block = raw.withColumn("_i", F.row_number().over(Window.partitionBy("file", "block").orderBy("_mid")) - 1)
    blocks = in_block.groupBy("file", "block").agg(F.count(F.lit(1)).alias("_n"))
    offsets = blocks.select("file", "block", (F.sum("_n").over(
        Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    numbered = in_block.join(offsets, ["file", "block"]).select(
        "file", (F.coalesce("_off", F.lit(0)) + F.col("_i")).alias("line"), "text")
    return numbered.withColumn("text", tx.strip_space("text")) if strip else numbered


def write_doc_lines(df: DataFrame, text_col: str, path: str, order_col: str | None = None) -> None:
    """Write one UTF-8 document per line: line ends become spaces, ends are stripped.

    With ``order_col`` the part files hold the documents in that order.
    """
    out = df.select(*([order_col] if order_col else []),
                    tx.strip_space(tx.line_ends_to_space(F.col(text_col))).alias("value"))
    if order_col:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(n, order_col).sortWithinPartitions(order_col)
    out.select("value").write.text(path)


def path_name(value: Column | str) -> Column:
    """``value`` as the name of a file or folder, whatever characters it holds.

    Characters with a meaning in paths are percent-encoded, a leading dot or underscore too, since readers
    pass over such files.  An empty value becomes ``=``.
    """
    name = F.replace(F.replace(F.url_encode(value), F.lit("+"), F.lit("%20")), F.lit("*"), F.lit("%2A"))
    name = F.regexp_replace(F.regexp_replace(name, r"^\.", "%2E"), "^_", "%5F")
    return F.when(name == "", "=").otherwise(name)


def path_value(name: Column | str) -> Column:
    """The value that ``path_name`` wrote as ``name``; a name that is no percent-encoded text stays as it is."""
    name = F.col(name) if isinstance(name, str) else name
    return F.when(name == "=", "").otherwise(F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name))


def write_files(pieces: DataFrame, folder: str, order_cols: list[str] | None = None) -> None:
    """Write one file for each ``path`` (relative to ``folder``), which holds its rows' ``content`` bytes one after the other.

    A file is written as its rows stream by, under a hidden name until it is complete, so large files need no
    memory and a task that is run again leaves no half of one.  Works on all storage that pyarrow reaches.
    """
    def write(rows: Iterator[Row]) -> None:
        storage, base = fs.FileSystem.from_uri(folder)
        for path, parts in groupby(rows, key=lambda row: row["path"]):
            parent, _, name = f"{base}/{path}".rpartition("/")
            storage.create_dir(parent, recursive=True)
            hidden = f"{parent}/.{uuid4().hex}"
            with storage.open_output_stream(hidden, compression=None) as out:
                for row in parts:
                    out.write(row["content"])
            storage.move(hidden, f"{parent}/{name}")
    order = order_cols or []
    pieces.repartition("path").sortWithinPartitions("path", *order).select("path", "content").foreachPartition(write)


def _list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The paths of the files in each folder, hidden ones left out."""
    for batch in batches:
        for folder in batch.column("folder").to_pylist():
            storage, base = fs.FileSystem.from_uri(folder)
            found = storage.get_file_info(fs.FileSelector(base))
            yield pa.RecordBatch.from_arrays([pa.array([file.path for file in found if file.is_file and file.base_name[0] not in "._"],
                                                       pa.string())], ["path"])


def _read_files(folder: str):
    """Task that reads whole files on the storage of ``folder``, some 16 MB at once."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, _ = fs.FileSystem.from_uri(folder)
        paths, contents, size = [], [], 0
        for path in (path for batch in batches for path in batch.column("path").to_pylist()):
            with storage.open_input_stream(path, compression=None) as file:
                contents.append(file.read())
            paths.append(path)
            size += len(contents[-1])
            if size >= 16_000_000 or len(paths) >= 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(contents, pa.binary())], ["path", "content"])
                paths, contents, size = [], [], 0
        if paths:
            yield pa.RecordBatch.from_arrays([pa.array(paths), pa.array(contents, pa.binary())], ["path", "content"])
    return task


def read_doc_files(spark: SparkSession, folder: str, encoding: str = "ISO-8859-1") -> DataFrame:
    """(group, file_name, text, n_bytes): every file in the folders of ``folder``, decoded, empty files included.

    ``group`` is the name of the folder holding the file; percent-encoded names
    are decoded.  Spark's ``binaryFile`` source passes over empty files, and
    ``SparkContext.binaryFiles`` looks at every file on the driver first.  So here tasks
    list the folders, and the files are dealt to tasks that read many each.
    Works on all storage that pyarrow reaches.
    """
    storage, base = fs.FileSystem.from_uri(folder)
    groups = [(f"{folder}/{quote(entry.base_name)}" if "://" in folder else f"{folder}/{entry.base_name}",)
              for entry in storage.get_file_info(fs.FileSelector(base, allow_not_found=True))
              if not entry.is_file and entry.base_name[0] not in "._"]
    listed = spark.createDataFrame(groups, "folder string").repartition(len(groups) or 1).mapInArrow(_list_files, "path string")
    files = (listed.repartition(4 * spark.sparkContext.defaultParallelism)
             .mapInArrow(_read_files(folder), "path string, content binary"))
    parts = F.split("path", "/")
    return files.select(path_value(F.element_at(parts, -2)).alias("group"), path_value(F.element_at(parts, -1)).alias("file_name"),
                        F.decode("content", encoding).alias("text"), F.length("content").cast("int").alias("n_bytes"))


def read_annotations(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines of detector output with a declared (nested) schema."""
    return spark.read.schema(schema).json(path)


def _detector_names(kind: T.DataType) -> T.DataType:
    """The same type with field names as detectors write them: ``begin_offset`` is ``BeginOffset``."""
    if isinstance(kind, T.ArrayType):
        return T.ArrayType(_detector_names(kind.elementType))
    if isinstance(kind, T.StructType):
        return T.StructType([T.StructField(f.name.title().replace("_", ""), _detector_names(f.dataType)) for f in kind])
    return kind


def write_detector_records(df: DataFrame, path: str) -> None:
    """One JSON object on a line for each row, with the detectors' field names at every depth."""
    named = _detector_names(df.schema)
    df.select(*[F.col(f.name).cast(new.dataType).alias(new.name) for f, new in zip(df.schema, named)]).write.json(path)


def read_detector_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON lines with the detectors' field names, as rows of ``schema``; absent fields are null."""
    named = _detector_names(schema)
    return read_annotations(spark, path, named).select(*[
        F.col(new.name).cast(f.dataType).alias(f.name) for f, new in zip(schema, named)])


def write_csv(df: DataFrame, path: str, header: bool = False) -> None:
    """CSV without index; quotes inside fields are doubled."""
    (df.write.option("header", header).option("escape", '"').option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False).csv(path))


#: How line breaks, tabs and the backslash itself are written inside a value; null is written as \\N.
ESCAPES = (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r"), ("\t", "\\t"))


def _exact_text(options, sep: str, header: bool):
    """What a reader and a writer of exact delimited text have in common."""
    return (options.option("sep", sep).option("header", header).option("escape", '"').option("nullValue", "\\N")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))


def write_exact_text(df: DataFrame, path: str, sep: str = ",", header: bool = True) -> None:
    """Delimited text that ``read_exact_text`` reads back without changing any value.

    Every row is one line, so large files can be read in pieces.
    """
    def escaped(name: str) -> Column:
        value = F.col(f"`{name}`")
        for plain, written in ESCAPES:
            value = F.replace(value, F.lit(plain), F.lit(written))
        return value.alias(name)
    columns = [escaped(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in df.schema]
    _exact_text(df.select(*columns).write, sep, header).csv(path)


def read_exact_text(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",", header: bool = True) -> DataFrame:
    """Read what ``write_exact_text`` wrote, with the columns of ``schema`` in their order."""
    def unescaped(part: Column) -> Column:
        for value, written in ESCAPES[1:]:
            part = F.replace(part, F.lit(written), F.lit(value))
        return part

    def plain(name: str) -> Column:
        # Double backslashes are set apart first, so that the other escapes cannot start in the middle of one.
        return F.array_join(F.transform(F.split(F.col(f"`{name}`"), r"\\\\"), unescaped), "\\").alias(name)

    rows = _exact_text(spark.read.schema(schema), sep, header).csv(path)
    return rows.select(*[plain(f.name) if isinstance(f.dataType, T.StringType) else F.col(f"`{f.name}`") for f in schema])


def read_word_vectors(spark: SparkSession, path: str) -> DataFrame:
    """(word_id, word, vector) from a text file whose first line is a header
    (count and dimension) and whose other lines are a word and its floats,
    most frequent word first; ``word_id`` is the 0-based rank."""
    lines = read_doc_lines(spark, path, strip=False).where(F.col("line") > 0)
    parts = F.split("text", " ")
    return lines.select((F.col("line") - 1).alias("word_id"), F.get(parts, 0).alias("word"),
                        F.transform(F.slice(parts, 2, 1 << 20), lambda x: x.cast("float")).alias("vector"))


def write_word_vectors(df: DataFrame, path: str) -> None:
    """Write (word_id, word, vector) in the word-vector text format, one file.

    The format separates values by white space, so words that are null, empty or hold any are left out.
    """
    df = df.where((F.col("word") != "") & ~F.col("word").rlike(f"(?U){tx.WS}"))
    found = df.agg(F.count(F.lit(1)).alias("n"), F.coalesce(F.max(F.size("vector")), F.lit(0)).alias("dim")).first()
    header = df.sparkSession.createDataFrame([(None, f"{found['n']} {found['dim']}")], "word_id long, value string")
    body = df.select("word_id", F.concat_ws(" ", "word", F.array_join(
        F.transform("vector", lambda x: x.cast("string")), " ")).alias("value"))
    header.unionByName(body).repartition(1).sortWithinPartitions(F.asc_nulls_first("word_id")).select("value").write.text(path)
