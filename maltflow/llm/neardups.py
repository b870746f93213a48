"""Near-duplicate documents by a chosen-path similarity join on MinHash signatures.

Documents descend random trees: at each level a node splits by one minwise
token of its documents, so similar documents tend to stay together.  Small
nodes are compared exhaustively, large ones split further, and independent
trees are repeated until a pair at the threshold shares a node of the second
level with the wanted recall.  Where such a node is large, its documents may
part before they are compared; they are also joined on their rarest shingles,
which no pair at the threshold escapes.  Every link is confirmed on the full
shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from maltflow.llm import words
from maltflow.llm.keys import flag_keys, rows_with_keys, unused_name
from maltflow.operators.graph import star_components

SHINGLE = 5
LEVELS = 7
SLOTS = 1 << 22
SLICE_BYTES = 1 << 20  # text that a task hashes at once; hashing takes some forty times as much


def shingle_sets(found: words.Words) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle hash), distinct, in order of text.  A text of fewer words than a shingle
    has its whole word sequence as the only one; a text without words has none.

    Within a text, shingles are told apart by at least 40 bits of their hash."""
    hashes, counts = found.hashes(), found.counts
    texts, shingles = [], []
    for size in range(1, SHINGLE + 1):
        chosen = counts == size if size < SHINGLE else counts >= size
        if chosen.any():
            value, at = words.windows(hashes, found.first, size)
            text = np.searchsorted(found.first, at, side="right") - 1
            texts.append(text[chosen[text]])
            shingles.append((value + np.uint64(size))[chosen[text]])
    if not texts:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    bits = np.uint64(max(len(counts) - 1, 1).bit_length())
    keys = np.concatenate(texts).astype(np.uint64) << (np.uint64(64) - bits) | np.concatenate(shingles) >> bits
    keys.sort()
    keys = keys[np.append(True, np.diff(keys) != 0)]
    return (keys >> (np.uint64(64) - bits)).astype(np.int64), keys << bits


def _signatures(docs: DataFrame, doc_id: str, text: str, size: int) -> DataFrame:
    """Per document: set size, a 128-bit fingerprint of the set, and its minwise tokens.

    The fingerprint and the tokens come from the same 40 bits of each shingle
    hash, whatever the batch, so that equal sets always agree."""
    factors = np.random.default_rng(11).integers(0, 1 << 32, size, dtype=np.uint64).astype(np.uint32) | np.uint32(1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.slices(batch.column(text), SLICE_BYTES):
                part = batch.slice(begin, end - begin)
                row, shingle = shingle_sets(words.Words(part.column(text), lower=True))
                counts = np.bincount(row, minlength=part.num_rows)
                full = np.flatnonzero(counts)
                starts = (np.cumsum(counts) - counts)[full]
                short = shingle >> np.uint64(24)
                prints = np.zeros((2, part.num_rows), np.uint64)
                tokens = np.zeros((part.num_rows, size), np.uint32)
                if len(full):
                    for k in (0, 1):
                        prints[k, full] = np.add.reduceat(words.mix(short + np.uint64(k << 40)), starts)
                    low = words.mix(short).astype(np.uint32)
                    for k, factor in enumerate(factors):
                        tokens[full, k] = np.minimum.reduceat(low * factor, starts)
                yield pa.RecordBatch.from_arrays([
                    part.column(doc_id).cast(pa.int64()), pa.array(counts, pa.int64()),
                    *(pa.array(p.view(np.int64)) for p in prints),
                    pa.FixedSizeBinaryArray.from_buffers(
                        pa.binary(4 * size), part.num_rows, [None, pa.py_buffer(tokens)]).cast(pa.binary()),
                ], ["id", "n_shingles", "print_a", "print_b", "tokens"])

    return docs.select(doc_id, text).mapInArrow(run, "id long, n_shingles long, print_a long, print_b long, tokens binary")


def _matrix(column: pa.Array, kind, width: int) -> np.ndarray:
    """Equally long binary values as rows of numbers."""
    offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset: column.offset + len(column) + 1]
    return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]: offsets[-1]].view(kind).reshape(-1, width)


def _roots(signed: DataFrame, trees: int) -> DataFrame:
    """Every document's node below the root of each tree."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                token = _matrix(batch.column("tokens"), np.uint32, trees * LEVELS)[:, ::LEVELS]
                node = words.mix(token.astype(np.uint64) + (np.arange(1, trees + 1, dtype=np.uint64) << np.uint64(32)))
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.tile(np.arange(trees, dtype=np.int32), batch.num_rows)),
                    pa.array(node.ravel().view(np.int64)),
                    pa.array(np.repeat(batch.column("id").to_numpy(), trees))], ["tree", "node", "id"])

    return signed.select("id", "tokens").mapInArrow(run, "tree int, node long, id long")


def _candidates(signed: DataFrame, trees: int, most: int) -> tuple[DataFrame, DataFrame | None]:
    """Pairs (a, b), a < b, that meet in a small node, or as a large node's first document and another;
    and the ids of the documents in large nodes of the second level, if there are any."""
    nodes, found, crowded = _roots(signed, trees), [], None
    for level in range(1, LEVELS + 1):
        sizes = nodes.groupBy("tree", "node").agg(F.count(F.lit(1)).alias("n"), F.min("id").alias("pivot")).where("n > 1")
        shared = nodes.join(sizes, ["tree", "node"]).checkpoint()  # rows alone in their node end here
        small, large = shared.where(F.col("n") <= most), shared.where(F.col("n") > most)
        other = small.select("tree", "node", F.col("id").alias("b"))
        found.append(small.join(other, ["tree", "node"]).where("id < b").select(F.col("id").alias("a"), "b"))
        found.append(large.where("pivot < id").select(F.col("pivot").alias("a"), F.col("id").alias("b")))
        if large.isEmpty():
            break
        if level == 2:
            crowded = large.select("id").distinct()
        if level == LEVELS:
            break
        if level == 1:
            # Only documents in large nodes need the rest of their path through the tree.
            path = F.substring(F.col("tokens"), F.col("tree") * 4 * LEVELS + 1, F.lit(4 * LEVELS)).alias("path")
            large = large.join(rows_with_keys(signed, "id", large.select("id")), "id").select("tree", "node", "id", path)
        token = F.substring("path", 4 * level + 1, 4)
        nodes = large.select("tree", F.xxhash64("node", token).alias("node"), "id", "path")
    return reduce(DataFrame.unionByName, found).distinct(), crowded


def _slots(shingle: np.ndarray) -> np.ndarray:
    return (words.mix(shingle) & np.uint64(SLOTS - 1)).astype(np.int64)


def _slot_counts(texts: DataFrame) -> np.ndarray:
    """How often the shingles of each slot occur, or 0 where only one component has them.
    The table has the same size for any number of texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(begin, end - begin)
                row, shingle = shingle_sets(words.Words(part.column("text"), lower=True))
                slot = _slots(shingle >> np.uint64(24))
                order = np.argsort(slot)
                slot, component = slot[order], part.column("component").to_numpy()[row[order]]
                starts = np.flatnonzero(np.diff(slot, prepend=-1))
                if len(starts):
                    yield pa.RecordBatch.from_arrays([
                        pa.array(slot[starts].astype(np.int32)), pa.array(np.diff(starts, append=len(slot))),
                        pa.array(np.minimum.reduceat(component, starts)), pa.array(np.maximum.reduceat(component, starts))],
                        ["slot", "n", "least", "most"])

    found = texts.select("text", "component").mapInArrow(run, "slot int, n long, least long, most long").groupBy("slot").agg(
        F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most")).where("least < most")
    found = found.select("slot", "n").toArrow()
    counts = np.zeros(SLOTS, np.uint32)
    counts[found["slot"].to_numpy()] = np.minimum(found["n"].to_numpy(), (1 << 32) - 1)
    return counts


def _rare_shingles(texts: DataFrame, num: int, den: int) -> DataFrame:
    """(shingle, id, component, n, most): each text's rarest shingles, of which every text of
    another component that reaches the threshold with it has one.

    ``n`` is the size of the text's set.  If the shingle is the rarest that two
    texts have in common, all they share comes after it, so the other set can
    have at most ``most`` shingles."""
    counts = _slot_counts(texts)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in words.slices(batch.column("text"), SLICE_BYTES):
                part = batch.slice(begin, end - begin)
                row, shingle = shingle_sets(words.Words(part.column("text"), lower=True))
                shingle = shingle >> np.uint64(24)
                often = counts[_slots(shingle)]
                order = np.lexsort((shingle, often, row))
                row, shingle, often = row[order], shingle[order], often[order]
                sizes = np.bincount(row, minlength=part.num_rows)
                n = sizes[row]
                rest = n - words.spread(sizes)[1]
                most = rest * (num + den) // num - n
                keep = (often > 0) & (most * den >= n * num)
                row = pa.array(row[keep])
                yield pa.RecordBatch.from_arrays([
                    pa.array(shingle[keep].view(np.int64)), part.column("id").take(row), part.column("component").take(row),
                    pa.array(n[keep].astype(np.int32)), pa.array(most[keep].astype(np.int32))],
                    ["shingle", "id", "component", "n", "most"])

    return texts.select("id", "text", "component").mapInArrow(run, "shingle long, id long, component long, n int, most int")


def _pairs_by_rare_shingles(crowded: DataFrame, group: DataFrame, texts: DataFrame, num: int, den: int) -> DataFrame:
    """All pairs (a, b), a < b, of crowded documents in different groups that may reach the threshold."""
    labels = crowded.join(group, F.col("id") == F.col("node"), "left").select("id", F.coalesce("component", "id").alias("component"))
    rare = _rare_shingles(rows_with_keys(texts, "id", crowded).join(labels, "id"), num, den).checkpoint()
    # One of two similar texts admits partners of its own size, and one is outside the shingle's main group.
    # So the members of a large group never meet each other, nor do texts that share only a template.
    open_ = F.col("most") >= F.col("n")
    shared = rare.groupBy("shingle", "component").agg(F.count(F.lit(1)).alias("rows"), F.max(open_).alias("open")).groupBy(
        "shingle").agg(F.max_by("component", F.struct("rows", "component")).alias("main"), F.count(F.lit(1)).alias("groups"),
                       F.max("open").alias("open")).where("groups > 1 and open").select("shingle", "main")
    rare = rare.join(shared, "shingle").withColumn("inside", F.col("component") == F.col("main")).drop("main").checkpoint()
    left = rare.where(open_).select("shingle", "inside", *(F.col(c).alias(f"{c}_a") for c in ("id", "component", "n", "most")))
    right = rare.where("not inside").withColumn("inside", F.lit(True)).unionByName(rare.withColumn("inside", F.lit(False)))
    fits = (F.col("component_a") != F.col("component")) & (F.col("n_a") <= F.col("most")) & (F.col("n") <= F.col("most_a"))
    return left.join(right, ["shingle", "inside"]).where(fits).select(
        F.least("id_a", "id").alias("a"), F.greatest("id_a", "id").alias("b")).distinct()


def _similar_by_signature(pairs: DataFrame, signed: DataFrame, size: int, least: float) -> DataFrame:
    """Adds the estimated similarity and leaves out pairs far below the threshold."""
    # One byte of each token: equal by chance once in 256 times.
    def shrink(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                low = np.ascontiguousarray(_matrix(batch.column("tokens"), np.uint8, 4 * size)[:, ::4])
                yield pa.RecordBatch.from_arrays([batch.column("id"), pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(size), batch.num_rows, [None, pa.py_buffer(low)]).cast(pa.binary())], ["id", "sketch"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = (_matrix(batch.column(c), np.uint8, size) for c in ("sketch_a", "sketch_b"))
                close = (left == right).mean(axis=1)
                keep = pa.array(close >= least)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("a"), batch.column("b"), pa.array(close)], ["a", "b", "estimate"]).filter(keep)

    sketches = signed.select("id", "tokens").mapInArrow(shrink, "id long, sketch binary")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    sketches = rows_with_keys(sketches, "id", ids)
    joined = pairs.join(sketches.withColumnsRenamed({"id": "a", "sketch": "sketch_a"}), "a").join(
        sketches.withColumnsRenamed({"id": "b", "sketch": "sketch_b"}), "b")
    return joined.select("a", "b", "sketch_a", "sketch_b").mapInArrow(run, "a long, b long, estimate double")


def _confirm(pairs: DataFrame, texts: DataFrame, num: int, den: int) -> DataFrame:
    """The pairs whose full shingle sets reach the threshold."""
    def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Slices with a bounded size of text on both sides."""
        for begin, end in words.slices(batch.column("text_a"), SLICE_BYTES // 2):
            part = batch.slice(begin, end - begin)
            for first, last in words.slices(part.column("text_b"), SLICE_BYTES // 2):
                yield part.slice(first, last - first)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in parts(batch):
                n = part.num_rows
                both = pa.concat_arrays([part.column("text_a"), part.column("text_b")])
                row, shingle = shingle_sets(words.Words(both, lower=True))
                total = np.bincount(row % n, minlength=n)
                order = np.lexsort((shingle, row % n))
                row, shingle = (row % n)[order], shingle[order]
                common = np.bincount(row[1:][(row[1:] == row[:-1]) & (shingle[1:] == shingle[:-1])], minlength=n)
                keep = pa.array(common * den >= (total - common) * num)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(keep)

    ids = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    wanted = rows_with_keys(texts, "id", ids)
    joined = pairs.select("a", "b").join(wanted.withColumnsRenamed({"id": "a", "text": "text_a"}), "a").join(
        wanted.withColumnsRenamed({"id": "b", "text": "text_b"}), "b")
    return joined.select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def _links(pairs: DataFrame, known: DataFrame | None, texts: DataFrame, num: int, den: int) -> DataFrame:
    """The known links and as many confirmed pairs as show which documents belong together:
    each document's best candidate, then those that still join different groups."""
    best = pairs.groupBy("b").agg(F.max_by("a", F.struct("estimate", -F.col("a"))).alias("a"))
    links = _confirm(best, texts, num, den)
    links = (links if known is None else links.unionByName(known)).checkpoint()
    group = star_components(links).checkpoint()

    def grouped(column: str) -> DataFrame:
        return group.select(F.col("node").alias(column), F.col("component").alias(f"group_{column}"))

    left = (
        pairs.join(best, ["a", "b"], "left_anti").join(grouped("a"), "a", "left").join(grouped("b"), "b", "left")
        .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b"))
    )
    return links.unionByName(_confirm(left.select("a", "b").checkpoint(), texts, num, den)).checkpoint()


def near_duplicates(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
    num: int = 3, den: int = 4, recall: float = 0.999999, node_size: int = 32,
) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents are linked when the sets of their 5-word shingles (words without
    regard to ASCII case) have a Jaccard index of at least num/den.  The
    component is the smallest id reachable over links, and its document is kept.

    Equal sets meet by fingerprint, so any number of copies costs one document.
    The trees are as many as a pair at the threshold needs to share a
    second-level node with probability ``recall``; documents in large nodes of
    that level are also compared by their rarest shingles.  First each document's best
    candidate is confirmed; only candidates that still join different groups
    follow, so the texts compared grow with the documents, not with the pairs
    in a group.  Documents without words link with nothing.  Rows without an id
    are returned as not kept, without a component; ids must be unique."""
    trees = math.ceil(math.log(1 - recall) / math.log(1 - (num / den) ** 2))
    size = trees * LEVELS
    signed = _signatures(docs, doc_id, text, size).checkpoint()
    equal = signed.where("n_shingles > 0 and id is not null").groupBy("print_a", "print_b").agg(F.min("id").alias("first"))
    distinct = signed.join(equal.select(F.col("first").alias("id")), "id").select("id", "tokens").checkpoint()
    # Six standard errors of the estimate below the threshold: fewer pairs are lost than the recall allows.
    share = num / den
    least = share - 6 * math.sqrt(share * (1 - share) / size)
    texts = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    pairs, crowded = _candidates(distinct, trees, node_size)
    links = _links(_similar_by_signature(pairs.checkpoint(), distinct, size, least).checkpoint(), None, texts, num, den)
    group = star_components(links)
    if crowded is not None:
        group = group.checkpoint()
        pairs = _pairs_by_rare_shingles(crowded, group, texts, num, den).checkpoint()
        pairs = _similar_by_signature(pairs, distinct, size, least).checkpoint()
        if not pairs.isEmpty():
            group = star_components(_links(pairs, links, texts, num, den))
    classes = equal.join(group, F.col("first") == F.col("node"), "left").select(
        "print_a", "print_b", F.coalesce("component", "first").alias("component"))
    component = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("id"))
    return signed.drop("tokens").join(classes, ["print_a", "print_b"], "left").select(
        F.col("id").alias(doc_id), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents without those that repeat a smaller one; rows without an id stay.

    Only documents that may have to go are shuffled."""
    dropped, flag = unused_name(docs, "_dropped"), unused_name(docs, "_flag")
    gone = near_duplicates(docs, doc_id, text).where("not kept").select(F.col(doc_id).alias(dropped)).where(
        F.col(dropped).isNotNull()).checkpoint()
    flagged = flag_keys(docs, doc_id, gone, flag)
    checked = flagged.where(flag).join(gone, F.col(doc_id) == F.col(dropped), "left_anti")
    return flagged.where(~F.col(flag)).unionByName(checked).select(*docs.columns)
