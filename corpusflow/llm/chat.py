"""Format conversations as a prefix tree, so that shared beginnings are written once.

Conversations that begin with the same turns share the tree's nodes.  The
nodes are laid out depth-first in one token stream.  A token may look back only
along its own conversation, which needs two things of each node: the position
of its first token counted from the conversation's start, and the stretch of
the stream in which its tokens may be looked at, which ends with its last
descendant.

A turn is written as ``<|role|>user<|text|>hello<|end|>``.  Every control
string starts with ``<|``; where a role or text has that itself, with any number
of backslashes between, one backslash is added, and taken away on reading.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corpusflow.llm.vocabularies import bpe
from corpusflow.operators.ranking import sequential_index
from corpusflow.session import materialize, run_dir

TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*)<\|end\|>", re.DOTALL)


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def _chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number the turns of sorted conversations and name each by all turns up to it."""
    conversation, place, node = object(), 0, b""
    for batch in batches:
        places, nodes = [], []
        for key, role, text in zip(batch["conversation"], batch["role"], batch["text"]):
            if key != conversation:
                conversation, place, node = key, -1, b""
            place += 1
            node = xxhash.xxh3_128_digest(node + f"{len(role)} {role}{text}".encode())
            places.append(place)
            nodes.append(node)
        yield batch.assign(place=places, node=nodes)


def _write_turns(vocabulary: bytes):
    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = bpe(vocabulary)
        for batch in batches:
            out = []
            for role, text in zip(batch["role"], batch["text"]):
                parts = [f"<|role|>{escape(role)}<|text|>", escape(text), "<|end|>"]
                head, body, tail = (x.ids for x in tokenizer.encode_batch(parts, add_special_tokens=False))
                loss = len(body) if role == "assistant" else 0
                out.append((head + body + tail, len(head) + len(body) + len(tail), len(head), len(head) + loss))
            frame = pd.DataFrame(out, columns=["ids", "length", "loss_from", "loss_until"])
            yield pd.concat([batch[["node"]], frame], axis=1)
    return task


def format_conversations(turns: DataFrame, vocabulary: bytes) -> tuple[DataFrame, DataFrame]:
    """Lay conversations (conv_id, turn, role, text) out as a prefix tree of tokens.

    Returns two tables.  The tree has one row per node: node, depth, ids, start
    (place in the stream), position (of its first token in each conversation
    through it), attended_until (its tokens may be looked at from start up to
    here), loss_from and loss_until (tokens of the node under the loss mask:
    the text of assistant turns).  The paths have conv_id, place and node for
    every turn.  Turns are ordered by turn, then role and text; null roles and
    texts are empty; rows with a null conv_id form one conversation.
    ``vocabulary`` is the content of a byte-level ``tokenizers`` JSON file.
    """
    spark, folder = turns.sparkSession, run_dir(turns.sparkSession, "conversations")
    kind = turns.schema["conv_id"].dataType.simpleString()
    rows = turns.select(F.col("conv_id").cast("string").alias("conversation"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    chained = materialize(
        rows.repartition(parts, "conversation").sortWithinPartitions("conversation", "turn", "role", "text").drop("turn")
        .mapInPandas(_chain, "conversation string, role string, text string, place int, node binary"), f"{folder}/turns")

    # A conversation's path is the list of its nodes; in sorted order, paths walk the tree depth-first.
    nodes = F.array_sort(F.collect_list(F.struct("place", F.substring(F.hex("node"), 1, 16).alias("name"))))
    paths = chained.groupBy("conversation").agg(F.array_join(nodes["name"], "").alias("path"))
    paths = paths.groupBy("path").agg(F.min(F.coalesce("conversation", F.lit(""))).alias("first"))
    ranked = sequential_index(paths, ["path"], "rank").select("first", "rank")
    walked = chained.join(ranked, F.coalesce("conversation", F.lit("")) == F.col("first"))
    tree = walked.groupBy("node").agg(
        F.min("rank").alias("rank"), F.max("rank").alias("last_rank"), F.first("place").alias("depth"),
        F.first("role").alias("role"), F.first("text").alias("text"))
    tree = materialize(tree, f"{folder}/tree")
    written = materialize(tree.select("node", "role", "text").mapInPandas(
        _write_turns(vocabulary), "node binary, ids array<int>, length int, loss_from int, loss_until int"),
        f"{folder}/written")

    sizes = tree.select("node", "rank", "last_rank", "depth").join(written.select("node", "length"), "node")
    # Lengths by path first: then a running total over paths, and one within the new nodes of a path.
    by_path = _running_total(sizes.groupBy("rank").agg(F.sum("length").alias("total")), parts)
    inside = Window.partitionBy("rank").orderBy("depth")
    placed = (sizes.withColumn("inside", F.sum("length").over(inside) - F.col("length"))
              .join(by_path.select("rank", "before"), "rank").withColumn("start", F.col("before") + F.col("inside"))
              .join(by_path.select(F.col("rank").alias("last_rank"), F.col("until").alias("attended_until")), "last_rank"))
    along = Window.partitionBy("first").orderBy("place")
    positions = (walked.select("first", "place", "node").join(written.select("node", "length"), "node")
                 .select("node", (F.sum("length").over(along) - F.col("length")).alias("position"))
                 .groupBy("node").agg(F.first("position").alias("position")))
    stream = (placed.select("node", "depth", "start", "attended_until").join(positions, "node").join(written, "node"))
    return stream, chained.select(F.col("conversation").cast(kind).alias("conv_id"), "place", "node")


def _running_total(totals: DataFrame, parts: int) -> DataFrame:
    """(rank, before, until): running totals of ``total`` by rank, range by range."""
    ranges = totals.withColumn("range", F.floor(F.col("rank") / 4096))
    shift = ranges.groupBy("range").agg(F.sum("total").alias("sum"))
    shift = shift.select("range", (F.sum("sum").over(Window.orderBy("range")) - F.col("sum")).alias("shift"))
    until = F.sum("total").over(Window.partitionBy("range").orderBy("rank")) + F.col("shift")
    return ranges.join(shift, "range").select("rank", (until - F.col("total")).alias("before"), until.alias("until"))


def _read_nodes(vocabulary: bytes):
    def task(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = bpe(vocabulary)
        for batch in batches:
            out = []
            for ids, start, end in zip(batch["ids"], batch["loss_from"], batch["loss_until"]):
                written = tokenizer.decode(list(ids), skip_special_tokens=False)
                role, text = map(unescape, TURN.fullmatch(written).groups())
                out.append((role, text, unescape(tokenizer.decode(list(ids[start:end]), skip_special_tokens=False)),
                            len(written)))
            yield pd.concat([batch[["node"]], pd.DataFrame(out, columns=["role", "text", "loss", "chars"])], axis=1)
    return task


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation of sorted turns; only running digests are held."""
    names = ["conversation", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    conversation, open_row = object(), None

    def closed():
        return (conversation, open_row[0], open_row[1].hexdigest(), open_row[2], open_row[3].hexdigest(), open_row[4])

    for batch in batches:
        out = []
        for key, role, text, loss, chars in zip(*(batch[c] for c in ("conversation", "role", "text", "loss", "chars"))):
            if key != conversation:
                if open_row:
                    out.append(closed())
                conversation, open_row = key, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            open_row[0] += 1
            open_row[1].update(f"{role}\n{text}\n".encode())
            open_row[2] += len(loss)
            open_row[3].update(loss.encode())
            open_row[4] += chars
        yield pd.DataFrame(out, columns=names)
    if open_row:
        yield pd.DataFrame([closed()], columns=names)


def conversation_digests(stream: DataFrame, paths: DataFrame, vocabulary: bytes) -> DataFrame:
    """Read every conversation back from the token stream and digest it.

    One row per conv_id: n_turns, turns_sha256 (role, newline, text, newline of
    each turn), loss_chars and loss_sha256 (all text under the loss mask), and
    formatted_chars (length of the conversation as written).
    """
    kind = paths.schema["conv_id"].dataType.simpleString()
    read = stream.select("node", "ids", "loss_from", "loss_until").mapInPandas(
        _read_nodes(vocabulary), "node binary, role string, text string, loss string, chars long")
    read = materialize(read, run_dir(stream.sparkSession, "read-turns"))
    parts = int(stream.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    turns = paths.select(F.col("conv_id").cast("string").alias("conversation"), "place", "node").join(read, "node")
    digests = (turns.repartition(parts, "conversation").sortWithinPartitions("conversation", "place")
               .mapInPandas(_digest, "conversation string, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long"))
    return digests.select(F.col("conversation").cast(kind).alias("conv_id"), "n_turns", "turns_sha256", "loss_chars",
                          "loss_sha256", "formatted_chars")
