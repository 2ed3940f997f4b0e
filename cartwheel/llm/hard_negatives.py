"""Hard negatives: vectors of another label that score almost as high as a positive.

Components become whole numbers, so that scores are exact. The inner products
are read from tables: of every eight dimensions of an anchor, the sums of all
256 subsets are computed once. A vector's components, written in binary, give
one byte for each eight dimensions and each binary digit; a byte picks a subset
sum, and the sums of all digits are shifted and added.

Anchors and vectors are dealt into blocks of bounded size. Each pair of blocks
is one task's work and returns only its best few rows for each anchor.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwheel.session import reliable_checkpoint

SCALE = 256
BLOCK = 8192  # most anchors, and most vectors, that a task compares; hashing ids keeps blocks near it
ANCHORS_AT_ONCE = 256
ROWS_AT_ONCE = 1024
LIMIT = 1 << 27  # of a scaled component, so that scores fit into 64 bits
NONE = np.iinfo(np.int64).min


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """For every eight dimensions, the sum of each subset's components of each anchor."""
    groups = anchors.T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), dtype=anchors.dtype)
    for bit in range(8):
        sums[:, 1 << bit : 2 << bit] = sums[:, : 1 << bit] + groups[:, bit, None]
    return sums


def bit_planes(rows: np.ndarray) -> list[np.ndarray]:
    """Binary digits of whole numbers, lowest first, eight dimensions a byte; the last one is the sign."""
    digits = int(np.abs(rows).max(initial=0)).bit_length() + 1
    return [np.packbits((rows >> k & 1).astype(np.uint8), axis=1, bitorder="little") for k in range(digits)]


def table_scores(sums: np.ndarray, planes: list[np.ndarray]) -> np.ndarray:
    """Inner product of every row with every anchor."""
    total = np.zeros((len(planes[0]), sums.shape[2]), dtype=sums.dtype)
    found = np.empty_like(total)
    for digit in reversed(range(len(planes))):
        total <<= 1
        for group, table in enumerate(sums):
            np.take(table, planes[digit][:, group], axis=0, out=found, mode="clip")
            total += found
        if digit == len(planes) - 1:
            np.negative(total, out=total)
    return total


def scaled(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Components times ``SCALE``, rounded down; shorter vectors end in zeros."""
    lists = pa.concat_arrays(vectors.chunks) if vectors.num_chunks else pa.array([], vectors.type)
    values = np.floor(lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if np.abs(values).max(initial=0) >= LIMIT:
        raise ValueError(f"vector components must stay below {LIMIT // SCALE}")
    sizes = np.diff(lists.offsets.to_numpy())
    rows = np.repeat(np.arange(len(sizes)), sizes)
    whole = np.zeros((len(sizes), width), dtype=np.int64)
    whole[rows, np.arange(len(rows)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return whole


class Rows:
    """One block's vectors in the order of their ids."""

    def __init__(self, table: pa.Table, width: int):
        self.table = table.sort_by("vec_id")
        self.ids = self.table["vec_id"].to_numpy()
        self.labels = self.table["label"].to_numpy()
        self.vectors = scaled(self.table["vector"], width)


def read_blocks(anchors: pa.Table, vectors: pa.Table) -> tuple[Rows, Rows]:
    longest = max(pc.max(pc.list_value_length(t["vector"])).as_py() or 0 for t in (anchors, vectors))
    width = max(-(-longest // 8) * 8, 8)
    return Rows(anchors, width), Rows(vectors, width)


def score_keys(anchors: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For a few anchors at a time, their first place and one number per anchor and row.

    A number is higher for a higher score and, among equal scores, for an
    earlier row; ``unpack_keys`` gives both back.
    """
    highest = int(np.abs(anchors).max(initial=0)) * int(np.abs(rows).max(initial=0)) * max(anchors.shape[1], 1)
    anchors = anchors.astype(np.int32 if 2 * highest < 1 << 31 else np.int64)
    planes = bit_planes(rows)
    for low in range(0, len(anchors), ANCHORS_AT_ONCE):
        sums = subset_sums(anchors[low : low + ANCHORS_AT_ONCE])
        parts = range(0, len(rows), ROWS_AT_ONCE)
        scores = np.concatenate([table_scores(sums, [p[k : k + ROWS_AT_ONCE] for p in planes]) for k in parts])
        yield low, scores.T.astype(np.int64) * len(rows) + np.arange(len(rows))[::-1]


def unpack_keys(keys: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and row places of the numbers of ``score_keys``."""
    return keys // n_rows, n_rows - 1 - keys % n_rows


def compare(anchors: DataFrame, vectors: DataFrame, blocks: tuple[int, int], find, schema: str) -> DataFrame:
    """``find`` over every pair of an anchor block and a vector block."""

    def numbers(count: int) -> Column:
        return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))

    anchor_blocks, vector_blocks = blocks
    part = F.xxhash64("vec_id")
    left = anchors.withColumn("block", F.pmod(part, F.lit(anchor_blocks)))
    left = left.withColumn("part", F.explode(numbers(vector_blocks)))
    right = vectors.withColumn("part", F.pmod(part, F.lit(vector_blocks)))
    right = right.withColumn("block", F.explode(numbers(anchor_blocks)))
    left = left.toDF(*left.columns)  # both sides come from one table; Spark must tell their columns apart
    return left.groupBy("block", "part").cogroup(right.groupBy("block", "part")).applyInArrow(find, schema)


def find_positives(limit: int):
    """The best rows of the anchor's own label, for ``compare``."""

    def find(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        a, v = read_blocks(anchors, vectors)
        found = [], [], []
        for label in np.intersect1d(a.labels, v.labels):
            ours, theirs = np.flatnonzero(a.labels == label), np.flatnonzero(v.labels == label)
            for low, keys in score_keys(a.vectors[ours], v.vectors[theirs]):
                ids = a.ids[ours[low : low + len(keys)]]
                keys[ids[:, None] == v.ids[theirs]] = NONE
                if len(theirs) > limit:
                    keys = np.partition(keys, len(theirs) - limit, axis=1)[:, -limit:]
                rows, columns = np.nonzero(keys != NONE)
                scores, places = unpack_keys(keys[rows, columns], len(theirs))
                for column, values in zip(found, (ids[rows], v.ids[theirs[places]], scores), strict=True):
                    column.append(values)
        arrays = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in found]
        return pa.table(arrays, names=["vec_id", "positive_id", "positive_score"])

    return find


def find_negatives(limit: int, low_percent: int, high_percent: int):
    """The best rows of other labels in the range that each positive allows, for ``compare``."""

    def find(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        a, v = read_blocks(anchors, vectors)
        positives, n, found = a.table["positives"].to_pylist(), len(v.ids), []
        for low, keys in score_keys(a.vectors, v.vectors) if n else ():
            for anchor, row in enumerate(keys, low):
                other = np.sort(row[v.labels != a.labels[anchor]])
                for positive in positives[anchor]:
                    score = positive["positive_score"]
                    lowest, highest = -(-low_percent * score // 100), high_percent * score // 100
                    end = int(np.searchsorted(other, (highest + 1) * n))
                    for key in other[max(end - limit, 0) : end].tolist():
                        if key >= lowest * n:
                            found.append((a.ids[anchor], positive["positive_id"], score, v.ids[n - 1 - key % n], key // n))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        columns = list(zip(*found, strict=True)) or [()] * len(names)
        return pa.table([pa.array(c, pa.int64()) for c in columns], names=names)

    return find


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low_percent: int = 50, high_percent: int = 95
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` just below that positive.

    ``vectors`` has vec_id, label (a whole number) and embedding; other columns
    are ignored. A positive has the anchor's label. A negative has another one
    and between ``low_percent`` and ``high_percent`` of the positive's score.
    Scores are exact inner products of components times 256, rounded down;
    higher ones come first, then smaller ids. Rows in which the id, the label, the vector or a
    component is null or not finite take no part. Of rows that repeat an id the
    least one counts. A shorter vector is filled up with zeros.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").alias("vector"), is_anchor.alias("anchor")
    ).filter(usable & finite)
    single = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector", "anchor")).alias("row"))
    single = reliable_checkpoint(single.select("vec_id", "row.*"))
    total, chosen = single.agg(F.count(F.lit(1)), F.count_if("anchor")).first()
    blocks = max(math.ceil(chosen / BLOCK), 1), max(math.ceil(total / BLOCK), 1)
    everything = single.drop("anchor")
    anchors = single.filter("anchor").drop("anchor")

    near = compare(anchors, everything, blocks, find_positives(positives), "vec_id long, positive_id long, positive_score long")
    place = F.row_number().over(Window.partitionBy("vec_id").orderBy(F.desc("positive_score"), "positive_id"))
    near = near.withColumn("place", place).filter(F.col("place") <= positives)
    near = near.groupBy("vec_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))

    columns = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    find = find_negatives(negatives, low_percent, high_percent)
    hard = compare(anchors.join(near, "vec_id"), everything, blocks, find, columns)
    pair = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    hard = hard.withColumn("rank", F.row_number().over(pair)).filter(F.col("rank") <= negatives)
    return hard.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
