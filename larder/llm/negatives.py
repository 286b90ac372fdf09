"""Hard negatives: vectors of another label that an anchor likes almost as much as one of its own label.

Rows are searched through an inverted multi-index.  Each half of the space has
a codebook of its own; a pair of entries is a cell.  An anchor visits the cells
by falling bound on the inner products inside: the half-scores of the two
entries, each raised by the radius around the entry.  A heap yields that order
without sorting all pairs.  The search ends when no cell that is left can change
a result, so results are exact and the codebooks only decide how soon it ends.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.codes import distinct, nearest
from larder.llm.storage import stored
from larder.llm.vectors import blocks, matrix

ENTRIES = 32
# Vectors that the codebooks are fitted on; all are indexed.
SAMPLE = 4096
# Most rows that one task searches at a time.
BLOCK = 1 << 17
POSITIVES = 5
NEGATIVES = 5
# A negative scores at least this many hundredths of the positive's score.
LEAST = 80


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   least: int = LEAST) -> DataFrame:
    """For each anchor and each of its first ``positives`` rows of the same label, the first ``negatives`` rows of others.

    ``vectors`` has ``vec_id``, ``label`` and ``whole``, a vector of whole
    numbers; shorter vectors count as if they ended in zeros.  Rows rank by
    inner product with the anchor, equal ones by ``vec_id``.  A negative scores
    between ``least`` hundredths of the positive's score and all of it; so a
    positive with a score below zero has none.

    Rows without an id or a label take no part.  An id that is repeated counts
    once, with its smallest label and vector.  Anchors without a positive or
    negative give no row.
    """
    named = vectors.where("vec_id IS NOT NULL AND label IS NOT NULL AND whole IS NOT NULL")
    rows = stored(named.groupBy("vec_id").agg(F.min(F.struct("label", "whole")).alias("r")).select("vec_id", "r.*"), "vectors")
    width = max(rows.agg(F.max(F.size("whole"))).first()[0] or 0, 2)
    shelves, count = _shelved(rows, width)
    asking = rows.where(anchor).select("vec_id", "label", "whole")

    best = _searched(shelves, count, asking.withColumn("scores", F.array().cast("array<long>")),
                     width, lambda shelf, vector, label, _: shelf.positives(vector, label, positives))
    mine = _first(best.where("anchor_id <> vec_id"), ["anchor_id"], positives).select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    mine = stored(mine, "positives")

    scores = mine.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score"), asc=False).alias("scores"))
    windows = asking.join(scores.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = _searched(shelves, count, windows, width,
                      lambda shelf, vector, label, tops: shelf.negatives(vector, label, tops, negatives, least))
    ranked = _first(found, ["anchor_id", "top"], negatives)
    return (mine.join(ranked, (mine["anchor_id"] == ranked["anchor_id"]) & (mine["positive_score"] == ranked["top"]))
            .select(mine["anchor_id"], "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def _first(found: DataFrame, keys: list[str], n: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def half_books(sample: np.ndarray, entries: int = ENTRIES, rounds: int = 8) -> list[np.ndarray]:
    """A codebook for each half of the vectors, by rounds of k-means over a sample."""
    books = []
    for half in np.array_split(sample, 2, axis=1):
        each, _, times = distinct(half)
        book = each[np.linspace(0, len(each) - 1, min(entries, len(each))).astype(int)]
        for _ in range(rounds):
            entry, _ = nearest(each, book)
            for k in np.unique(entry):
                book[k] = np.average(each[entry == k], axis=0, weights=times[entry == k]).round()
        books.append(book)
    return books


def _shelved(rows: DataFrame, width: int) -> tuple[DataFrame, int]:
    """Rows with their cell and the block that holds them, and the number of blocks.

    Blocks follow the order of cells, so that a block has few of them.  A cell
    too large for one block is dealt over several by a hash of the id.
    """
    spark = rows.sparkSession
    sample = matrix(rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("whole").limit(SAMPLE).toArrow()["whole"], width)
    books = half_books(sample) if len(sample) else []

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            halves = np.array_split(matrix(table["whole"], width), 2, axis=1)
            for name, half, book in zip(("left", "right"), halves, books):
                each, which, _ = distinct(half)
                table = table.append_column(name, pa.array(nearest(each, book)[0][which].astype(np.int32)))
            yield from table.combine_chunks().to_batches()

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rows.schema) + ", left int, right int"
    placed = stored(rows.mapInArrow(cells, schema), "cells")
    cell = F.col("left") * ENTRIES + F.col("right")
    counts = {r.cell: r.n for r in placed.groupBy(cell.alias("cell")).agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    count = max(-(-total // BLOCK), min(total, spark.sparkContext.defaultParallelism), 1)
    start, starts = 0, [(0, 0)] * ENTRIES ** 2
    for c in sorted(counts):
        starts[c] = (start, counts[c])
        start += counts[c]
    first, n = (F.get(F.lit([s[k] for s in starts]), cell) for k in (0, 1))
    place = first + F.pmod(F.xxhash64("vec_id"), n)
    return placed.withColumn("block", F.floor(place * count / F.lit(max(total, 1))).cast("int")), count


def _searched(shelves: DataFrame, count: int, asking: DataFrame, width: int, search: Callable) -> DataFrame:
    """``anchor_id``, ``top``, ``vec_id``, ``score`` of what ``search`` finds for each anchor in each block.

    A task holds the rows of one block; anchors stream past it, so their number has no bound.
    """
    def visits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, shelf = [], None, None
        for table in blocks(batches, 1 << 12):
            at = np.asarray(table["block"])
            kind = np.asarray(table["asks"])
            cuts = np.concatenate(([0], np.flatnonzero((np.diff(at) != 0) | (np.diff(kind) != 0)) + 1, [len(at)]))
            for start, end in zip(cuts, cuts[1:]):
                part = table.slice(start, end - start)
                if at[start] != block:
                    held, block, shelf = [], at[start], None
                if not kind[start]:
                    held.append(part)
                    continue
                if shelf is None and held:
                    shelf, held = Shelf(pa.concat_tables(held), width), []
                if shelf is not None:
                    found = [(i, *hit) for i, label, vector, tops in zip(
                        part["vec_id"].to_pylist(), part["label"].to_pylist(), matrix(part["whole"], width), part["scores"].to_pylist())
                        for hit in search(shelf, vector, label, tops)]
                    columns = zip(*found) if found else [[]] * 4
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "top", "vec_id", "score"])

    none = F.lit(None)
    rows = shelves.select("block", F.lit(False).alias("asks"), "vec_id", "label", "whole", "left", "right",
                          none.cast("array<long>").alias("scores"))
    asks = asking.select(F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias("block"), F.lit(True).alias("asks"),
                         "vec_id", "label", "whole", none.cast("int").alias("left"), none.cast("int").alias("right"), "scores")
    return (rows.unionByName(asks).repartition(count, "block").sortWithinPartitions("block", "asks")
            .mapInArrow(visits, "anchor_id long, top long, vec_id long, score long"))


class Shelf:
    """The rows of one block, cell by cell."""

    def __init__(self, rows: pa.Table, width: int):
        left, right = (np.asarray(rows[c]).astype(np.int64) for c in ("left", "right"))
        order = np.lexsort((right, left))
        self.ids = np.asarray(rows["vec_id"])[order]
        self.labels = np.asarray(rows["label"])[order]
        self.vectors = matrix(rows["whole"], width)[order]
        self.floats = self.vectors.astype(np.float64)
        self.peak = int(np.abs(self.vectors).max(initial=0))
        cells = left[order] * ENTRIES + right[order]
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(cells)) + 1, [len(cells)]))
        self.cells = {divmod(int(cells[a]), ENTRIES): slice(a, b) for a, b in zip(cuts, cuts[1:])}
        # Each half: its entries that have rows here, the middle of their rows, and the distance to the farthest.
        self.halves = []
        for half, entry in zip(np.array_split(self.floats, 2, axis=1), (left[order], right[order])):
            present = np.unique(entry)
            middles = np.stack([half[entry == k].mean(0) for k in present])
            radii = np.array([np.sqrt(((half[entry == k] - m) ** 2).sum(1).max()) for k, m in zip(present, middles)])
            self.halves.append((present, middles, radii))

    def visit(self, vector: np.ndarray) -> Iterator[tuple[float, slice]]:
        """Cells by falling bound on the scores of their rows."""
        bounds, entries = [], []
        for part, (present, middles, radii) in zip(np.array_split(vector.astype(np.float64), 2), self.halves):
            bound = middles @ part + np.sqrt(part @ part) * radii
            order = np.argsort(-bound, kind="stable")
            # Rounding must not put a bound below a score.
            bounds.append((bound[order] + 1e-9 * np.abs(bound[order]) + 0.5).tolist())
            entries.append(present[order].tolist())
        (a, b), (left, right) = bounds, entries
        heap = [(-a[0] - b[0], 0, 0)]
        while heap:
            bound, i, j = heapq.heappop(heap)
            if (cell := self.cells.get((left[i], right[j]))) is not None:
                yield -bound, cell
            if j + 1 < len(b):
                heapq.heappush(heap, (-a[i] - b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(heap, (-a[i + 1] - b[0], i + 1, 0))

    def scorer(self, vector: np.ndarray) -> Callable[[slice], np.ndarray]:
        """Exact scores of a cell's rows: in floats, which are faster, unless sums could be rounded there."""
        if len(vector) * self.peak * int(np.abs(vector).max(initial=0)) < 1 << 53:
            vector = vector.astype(np.float64)
            return lambda cell: (self.floats[cell] @ vector).astype(np.int64)
        return lambda cell: self.vectors[cell] @ vector

    def positives(self, vector: np.ndarray, label: int, n: int) -> list[tuple[int, int, int]]:
        """The first ``n + 1`` rows of a label, as the anchor may be one of them."""
        best: list[tuple[int, int]] = []
        scored = self.scorer(vector)
        for bound, cell in self.visit(vector):
            if len(best) > n and bound < -best[n][0]:
                break
            same = self.labels[cell] == label
            if same.any():
                best = _merged(best, scored(cell)[same], self.ids[cell][same], n + 1)
        return [(0, i, -score) for score, i in best]

    def negatives(self, vector: np.ndarray, label: int, tops: list[int], n: int, least: int) -> list[tuple[int, int, int]]:
        """The first ``n`` rows of other labels in the window below each of the scores ``tops``."""
        open_ = {top: (-(-least * top // 100), []) for top in tops if least * top <= 100 * top}
        done, scored = {}, self.scorer(vector)
        for bound, cell in self.visit(vector):
            for top, (low, best) in list(open_.items()):
                if bound < low or (len(best) == n and bound < -best[-1][0]):
                    done[top] = open_.pop(top)
            if not open_:
                break
            scores = scored(cell)
            fits = (self.labels[cell] != label) & (scores <= max(open_)) & (scores >= min(low for low, _ in open_.values()))
            if fits.any():
                scores, ids = scores[fits], self.ids[cell][fits]
                for top, (low, best) in open_.items():
                    inside = (scores <= top) & (scores >= low)
                    open_[top] = (low, _merged(best, scores[inside], ids[inside], n))
        return [(top, i, -score) for top, (_, best) in (done | open_).items() for score, i in best]


def _merged(best: list[tuple[int, int]], scores: np.ndarray, ids: np.ndarray, n: int) -> list[tuple[int, int]]:
    """The first ``n`` of the old and new (-score, id)."""
    if len(best) == n and len(scores):
        better = scores >= -best[-1][0]
        scores, ids = scores[better], ids[better]
    return heapq.nsmallest(n, [*best, *zip((-scores).tolist(), ids.tolist())]) if len(scores) else best
