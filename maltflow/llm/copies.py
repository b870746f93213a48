"""Exact copies of texts, found by inserting whole texts into Patricia tries.

Texts are dealt over the tasks by length and content hash, so copies meet in
one trie, whose terminal nodes store the document that owns the text.  Spark
sorts the rows of a task by that key, and on disk where memory is short: once
the next key begins, the subtree of the last one is complete and is let go.
A trie therefore never holds more than the different texts of one key.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from maltflow.llm.keys import flag_keys
from maltflow.session import fresh_folder

HOT_KEYS = 10_000  # at most so many keys can hold more than one row in HOT_KEYS


class PatriciaTrie:
    """A radix trie over byte strings whose single-child paths are one edge.

    A node is [label of the edge to it, children by first byte, owner or None]."""

    def __init__(self):
        self.root = [b"", {}, None]

    def owner(self, text: bytes, candidate: int) -> int:
        """The owner of the text; a text that is new to the trie gets the candidate."""
        node, at = self.root, 0
        while at < len(text):
            child = node[1].get(text[at])
            if child is None:
                node[1][text[at]] = [text[at:], {}, candidate]
                return candidate
            label = child[0]
            if not text.startswith(label, at):
                child = self._split(node, child, _common(label, text, at))
            node, at = child, at + len(child[0])
        if node[2] is None:
            node[2] = candidate
        return node[2]

    @staticmethod
    def _split(parent: list, child: list, length: int) -> list:
        """Cuts the edge to ``child`` after ``length`` bytes and returns the node between."""
        middle = [child[0][:length], {child[0][length]: child}, None]
        parent[1][child[0][0]] = middle
        child[0] = child[0][length:]
        return middle


def _common(label: bytes, text: bytes, at: int) -> int:
    """How many bytes of the label the text continues with, by halving."""
    low, high = 0, min(len(label), len(text) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if text.startswith(label[:middle], at):
            low = middle
        else:
            high = middle - 1
    return low


def _owners(rows: DataFrame) -> DataFrame:
    """Replaces ``text`` by ``owner``: of the rows with equal key, part and text, the first by ``id``, largest first.

    The text stays where ``part`` is not NULL and the row owns it."""
    placed = rows.repartition("key", "part").sortWithinPartitions("key", "part", F.desc("id"))
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in rows.schema] + [T.StructField("owner", T.LongType())])
    given, names = rows.columns, schema.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, last = PatriciaTrie(), None
        for batch in batches:
            keys = zip(batch.column("key").to_pylist(), batch.column("part").to_pylist())
            owners = np.zeros(batch.num_rows, np.int64)
            ids = batch.column("id").to_numpy()
            texts = batch.column("text").cast(pa.large_binary())
            for i, key in enumerate(keys):
                if key != last:
                    trie, last = PatriciaTrie(), key
                owners[i] = trie.owner(texts[i].as_py(), int(ids[i]))
            keep = pa.compute.and_(pa.compute.is_valid(batch.column("part")), pa.array(owners == ids))
            text = pa.compute.if_else(keep, batch.column("text"), pa.scalar(None, batch.column("text").type))
            columns = [text if name == "text" else batch.column(name) for name in given]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(owners)], names)

    return placed.mapInArrow(run, schema)


def exact_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", hot_rows: int = 250) -> DataFrame:
    """Every row without its text, with keep_id, group_size and kept.

    Rows belong together when their texts are equal byte for byte; NULL counts
    as the empty text.  The row with the largest id of a group is kept, and
    ``keep_id`` names it.  Rows that share an id and a text are kept or not
    together.  Rows without an id are compared with nothing: they are kept, as
    groups of one without a keep_id.  Ids must be whole numbers.  Other columns
    pass through; columns of the added names are replaced.

    A text whose length and hash no other text has is never shuffled.  A key with
    more than ``hot_rows`` rows, and more than one row in ``HOT_KEYS``, is dealt over
    several tasks; only the owner each of them finds is compared again, so no
    task receives all copies of a text."""
    spark = docs.sparkSession
    docs = docs.drop("keep_id", "group_size", "kept")
    names = [c for c in docs.columns if c != text]
    body = F.coalesce(F.col(text), F.lit(""))
    # The caller's columns travel in one struct, so their names cannot clash with those used here.
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in names)).alias("row"), F.col(doc_id).cast("long").alias("id"),
                       F.xxhash64(F.octet_length(body), body).alias("key"), body.alias("text"))
    counted = rows.where("id is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").checkpoint()
    total = counted.agg(F.sum("n")).first()[0] or 0
    share = max(hot_rows, total // HOT_KEYS)
    # No more than HOT_KEYS keys can have so many rows, so this table may be broadcast.
    hot = counted.where(F.col("n") > share).select(F.col("key").alias("hot"), F.ceil(F.col("n") / share).alias("parts"))

    flagged = flag_keys(rows, "key", counted.select("key"), "flag")
    shared = F.col("flag") & F.col("id").isNotNull()
    alone = flagged.where(~shared).select("row", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    dealt = flagged.where(shared).join(F.broadcast(hot), F.col("key") == F.col("hot"), "left").select(
        "row", "id", "key", F.pmod(F.xxhash64("id"), "parts").alias("part"), "text")
    path = fresh_folder(spark, "copies")
    _owners(dealt).write.parquet(path)
    found = spark.read.parquet(path)

    # The owners found in the parts of a hot key: at most two for every ``share`` rows.
    parts = found.where("text is not null").select("id", "key", F.lit(None).cast("long").alias("part"), "text").distinct()
    owners = _owners(parts).select("key", F.col("id").alias("owner"), F.col("owner").alias("whole_owner"))
    sizes = found.groupBy("key", "owner").agg(F.count(F.lit(1)).alias("n")).join(owners, ["key", "owner"], "left").select(
        "key", "owner", "n", F.coalesce("whole_owner", "owner").alias("keep_id")).checkpoint()
    groups = sizes.groupBy("key", "keep_id").agg(F.sum("n").alias("group_size"))
    sizes = sizes.join(groups, ["key", "keep_id"]).select("key", "owner", "keep_id", "group_size")
    together = found.select("row", "key", "owner").join(sizes, ["key", "owner"]).select("row", "keep_id", "group_size")
    whole = alone.unionByName(together)
    kept = F.col("keep_id").isNull() | (F.col(f"row.`{doc_id}`") == F.col("keep_id"))
    kind = docs.schema[doc_id].dataType
    return whole.select(*(F.col(f"row.`{c}`").alias(c) for c in names), F.col("keep_id").cast(kind).alias("keep_id"), "group_size", kept.alias("kept"))
