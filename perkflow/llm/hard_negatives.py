"""Hard negatives for contrastive training: rows of another label that score nearly as high as a positive.

Anchors come in blocks of bounded size, and each block is held against all rows. A
block's anchors form a spanning tree with short edges. Once a row's score at an
anchor lies between two bounds, its score at a child anchor lies between the same
bounds widened by the length of the edge times the length of the row's vector.
Only rows whose bounds reach into a window that is asked for are scored there
exactly, so anchors that are close together share most of the work. Each task
keeps the best rows it has seen for every anchor, and these lists are then merged.

Vectors hold whole numbers, so scores (inner products) are exact. Higher scores
come first, ties by smaller id.

Defined results: rows without id, label or vector, or with a missing entry, take no
part, nor do vectors of another length than most have. Of anchors that share an id,
the one with the smallest label and vector is used. An anchor is never its own
positive; other rows that share an id are each listed. Without anchors the result
is empty. Columns other than id, label and vector are not read.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from perkflow.llm.tables import written_table
from perkflow.llm.vectors import of_one_length
from perkflow.operators.ids import ordered_positions
from perkflow.session import run_folder

# Anchors held against all rows at a time, and rows whose bounds a task keeps at a time.
BLOCK, CHUNK = 1024, 2048
_LISTED = "anchor long, place int, id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


@dataclass(frozen=True)
class Windows:
    """A negative's score, times ``scale``, lies between ``low`` and ``high`` times the positive's."""

    low: int = 30
    high: int = 90
    scale: int = 100

    def around(self, positive: int) -> tuple[int, int]:
        """Smallest and largest score of a negative for this positive's score."""
        return -(-self.low * positive // self.scale), self.high * positive // self.scale


def spanning_tree(vectors: np.ndarray) -> list[tuple[int, int, float]]:
    """``(anchor, parent, edge length)`` of a shortest spanning tree, parents first; the root has parent -1."""
    near = np.full(len(vectors), np.inf)
    parent = np.full(len(vectors), -1)
    done = np.zeros(len(vectors), bool)
    order = []
    at = 0
    for _ in range(len(vectors)):
        done[at] = True
        order.append((at, int(parent[at]), float(near[at]) * (1 + 1e-9)))
        reach = np.sqrt(((vectors - vectors[at]).astype(float) ** 2).sum(1))
        closer = ~done & (reach < near)
        near[closer], parent[closer] = reach[closer], at
        at = int(np.where(done, np.inf, near).argmin())
    return order


class Best:
    """The first ``size`` rows seen for one list, by falling score and rising id."""

    def __init__(self, size: int):
        self.size, self.ids, self.scores = size, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> float:
        """Scores below this one can not enter the list any more."""
        return self.scores[-1] if len(self.scores) == self.size else -np.inf

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        able = scores >= self.least
        ids, scores = np.concatenate([self.ids, ids[able]]), np.concatenate([self.scores, scores[able]])
        first = np.lexsort((ids, -scores))[:self.size]
        self.ids, self.scores = ids[first], scores[first]


def _scores(vectors: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point serves while all partial sums fit."""
    if np.abs(vectors).max(initial=0).astype(float) * np.abs(anchor).astype(float).sum() < 2.0**53:
        return (vectors.astype(float) @ anchor.astype(float)).astype(np.int64)
    return vectors @ anchor


def scan(rows: DataFrame, anchors: np.ndarray, labels: np.ndarray, names: np.ndarray, lists: list[list[Best]],
         ranges: Callable[[int, list[Best]], list[tuple[float, float]]], same_label: bool) -> DataFrame:
    """The best rows for each list of each anchor, among the rows that one task sees.

    ``ranges`` gives the scores that each list of an anchor can still take.
    """
    tree = spanning_tree(anchors)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), CHUNK):
                part = batch.slice(start, CHUNK)
                vectors = part.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(part), -1)
                ids, label = part.column("id").to_numpy(), part.column("label").to_numpy()
                length = np.sqrt((vectors.astype(float) ** 2).sum(1)) * (1 + 1e-9)
                low, high = np.empty((2, len(anchors), len(part)))
                for at, parent, edge in tree:
                    if parent < 0:
                        low[at] = high[at] = _scores(vectors, anchors[at])
                    else:
                        low[at], high[at] = low[parent] - edge * length, high[parent] + edge * length
                    wanted = (label == labels[at]) & (ids != names[at]) if same_label else label != labels[at]
                    spans = ranges(at, lists[at])
                    if not spans:
                        continue
                    reach = np.zeros(len(part), bool)
                    for least, most in spans:
                        reach |= (high[at] + 0.5 >= least) & (low[at] - 0.5 <= most)
                    found = np.flatnonzero(wanted & reach)
                    scores = _scores(vectors[found], anchors[at])
                    low[at][found] = high[at][found] = scores
                    for best, (least, most) in zip(lists[at], spans):
                        inside = (scores >= least) & (scores <= most)
                        best.add(ids[found][inside], scores[inside])
        columns = [(names[at], place, best) for at, some in enumerate(lists) for place, best in enumerate(some) if len(best.ids)]
        for name, place, best in columns:
            yield pa.RecordBatch.from_pydict({
                "anchor": np.full(len(best.ids), name), "place": np.full(len(best.ids), place, np.int32),
                "id": best.ids, "score": best.scores})

    return rows.mapInArrow(search, _LISTED)


def _first(listed: DataFrame, n: int) -> DataFrame:
    """The first ``n`` rows of each list, numbered from 1."""
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id")
    return listed.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def _mine_block(rows: DataFrame, block: list, positives: int, negatives: int, windows: Windows) -> DataFrame:
    names, labels = (np.array([row[column] for row in block]) for column in ("id", "label"))
    anchors = np.array([row["vector"] for row in block])

    def open_end(_: int, lists: list[Best]) -> list[tuple[float, float]]:
        return [(lists[0].least, np.inf)]

    near = scan(rows, anchors, labels, names, [[Best(positives)] for _ in block], open_end, same_label=True)
    chosen = {name: [] for name in names.tolist()}
    for row in _first(near, positives).orderBy("anchor", "rank").collect():
        chosen[row["anchor"]].append((row["rank"] - 1, row["id"], row["score"]))
    asked = [[windows.around(score) for *_, score in chosen[name]] for name in names.tolist()]

    def window(at: int, lists: list[Best]) -> list[tuple[float, float]]:
        return [(max(least, best.least), most) for best, (least, most) in zip(lists, asked[at])]

    found = scan(rows, anchors, labels, names, [[Best(negatives) for _ in spans] for spans in asked], window, same_label=False)
    pairs = [(name, *positive) for name, some in chosen.items() for positive in some]
    positive = rows.sparkSession.createDataFrame(pairs, "anchor long, place int, positive_id long, positive_score long")
    return (_first(found, negatives).join(F.broadcast(positive), ["anchor", "place"])
            .select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def hard_negatives(rows: DataFrame, anchors: DataFrame, id_col: str = "vec_id", label_col: str = "label",
                   vector_col: str = "vector", positives: int = 5, negatives: int = 10, windows: Windows = Windows()) -> DataFrame:
    """Per anchor and each of its best ``positives``: the first ``negatives`` whose score lies in the positive's window.

    ``vector_col`` is an array of longs; ``anchors`` has the same columns as ``rows``.
    """
    spark = rows.sparkSession

    def usable(table: DataFrame) -> DataFrame:
        named = table.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                             F.col(vector_col).alias("vector"))
        return of_one_length(named.where("id is not null and label is not null"))

    stored = written_table(usable(rows), "rows")
    single = usable(anchors).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("_row")).select("id", "_row.*")
    placed = written_table(ordered_positions(single, ["label", "id"], "place"), "anchors")
    folder = run_folder(spark, "hard-negatives")
    for start in range(0, placed.count(), BLOCK):
        block = placed.where((F.col("place") > start) & (F.col("place") <= start + BLOCK)).orderBy("place").collect()
        _mine_block(stored, block, positives, negatives, windows).write.parquet(f"{folder}/part={start}")
    spark.createDataFrame([], RESULT).write.parquet(f"{folder}/part=-1")
    return spark.read.schema(RESULT).parquet(folder).drop("part")
