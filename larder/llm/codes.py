"""Compress vectors to a byte per part: each part becomes the number of its nearest codebook entry.

The distinct parts of a block of vectors are sorted and read as a trie, one
component per level.  Walking it depth first, the squared distances to all
entries that parts with a common beginning share are added up once.  Where too
few parts go on together to gain by that, the rest of their distances is one
matrix product.  At the leaves the nearest entry is taken, and the parts are
added to it as often as they occur.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.vectors import blocks, exact, matrix

PARTS = 4
ENTRIES = 256
ROUNDS = 4
# Up to this many parts that share a beginning are finished together.
_FEW = 16
_ROWS = 4096


def distinct(parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct rows in lexicographic order, which of them each row is, and how often each occurs."""
    order = np.lexsort(parts.T[::-1])
    ordered = parts[order]
    new = np.ones(len(parts), bool)
    new[1:] = (ordered[1:] != ordered[:-1]).any(1)
    which = np.empty(len(parts), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], which, np.bincount(which)


def nearest(parts: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of ``book`` (the first of equals) and squared distance to it, for sorted distinct ``parts``."""
    parts, book = exact(parts, book)
    entry, distance = np.empty(len(parts), np.int64), np.empty(len(parts), np.int64)

    def leaves(rows: np.ndarray, depth: int, shared: np.ndarray) -> None:
        ends = book[:, depth:]
        base = shared + (ends * ends).sum(1)
        for at in range(0, len(rows), _ROWS):
            some = rows[at:at + _ROWS]
            tails = parts[some, depth:]
            apart = base - 2 * (tails @ ends.T)
            entry[some] = best = apart.argmin(1)
            distance[some] = apart[np.arange(len(some)), best] + (tails * tails).sum(1)

    branches = [(0, len(parts), 0, np.zeros(len(book), parts.dtype))]
    while branches:
        start, end, depth, shared = branches.pop()
        if end - start <= _FEW or depth == parts.shape[1]:
            leaves(np.arange(start, end), depth, shared)
            continue
        values = parts[start:end, depth]
        cuts = np.concatenate(([0], np.flatnonzero(np.diff(values)) + 1, [end - start]))
        sizes = np.diff(cuts)
        small = np.repeat(sizes <= _FEW, sizes)
        leaves(start + np.flatnonzero(small), depth, shared)
        for i in np.flatnonzero(sizes > _FEW):
            step = values[cuts[i]] - book[:, depth]
            branches.append((start + cuts[i], start + cuts[i + 1], depth + 1, shared + step * step))
    return entry, distance


def train(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """Codebook of each part of the vectors in the column ``whole``, none if there are no vectors.

    Books start as the vectors with the smallest ``vec_id`` (rows without one
    come last, rows with the same one by their components).  In each round every
    part goes to its nearest entry and the entry moves to the floor of their
    mean; one without parts stays.  Vectors that are shorter than the longest,
    or not a multiple of ``parts`` long, count as if they ended in zeros.  Only
    books and sums for their entries reach Spark's driver, however many vectors
    there are.
    """
    size = vectors.agg(F.max(F.size("whole"))).first()[0]
    if not size:
        return []
    width = -(-size // parts)
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "whole").select("whole").limit(entries)
    start = matrix(first.toArrow()["whole"], width * parts)
    books = [start[:, i * width:(i + 1) * width] for i in range(parts)]
    names = [f"s{i}" for i in range(width)]
    for _ in range(rounds):
        found = (vectors.select("whole").mapInArrow(_sums(books, names), ", ".join(f"{c} long" for c in ("part", "entry", "n", *names)))
                 .groupBy("part", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *names)]))
        for row in found.collect():
            books[row.part][row.entry] = [row[c] // row.n for c in names]
    return books


def _cut(table: pa.Table, books: list[np.ndarray]) -> Iterator[np.ndarray]:
    width = books[0].shape[1] if books else 0
    vectors = matrix(table["whole"], width * len(books))
    return (vectors[:, i * width:(i + 1) * width] for i in range(len(books)))


def _sums(books: list[np.ndarray], names: list[str]):
    """Sums of the parts next to each entry, for the parts of one task."""
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = [np.zeros(len(b), np.int64) for b in books]
        sums = [np.zeros(b.shape, np.int64) for b in books]
        for table in blocks(batches):
            for i, part in enumerate(_cut(table, books)):
                each, _, times = distinct(part)
                entry, _ = nearest(each, books[i])
                n[i] += np.bincount(entry, times, len(books[i])).astype(np.int64)
                for k, values in enumerate(each.T):
                    sums[i][:, k] += np.bincount(entry, times * values, len(books[i])).astype(np.int64)
        for i, counts in enumerate(n):
            used = np.flatnonzero(counts)
            columns = [np.full(len(used), i), used, counts[used], *sums[i][used].T]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["part", "entry", "n", *names])

    return of


def coded(vectors: DataFrame, books: list[np.ndarray]) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (a byte per part) and ``error``, the squared distance to what the code stands for.

    One row for each row of ``vectors``, null and repeated ids included; other columns are left out.
    """
    def of(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks(batches):
            code = np.empty((table.num_rows, len(books)), np.uint8)
            error = np.zeros(table.num_rows, np.int64)
            for i, part in enumerate(_cut(table, books)):
                each, which, _ = distinct(part)
                entry, apart = nearest(each, books[i])
                code[:, i] = entry[which]
                error += apart[which]
            packed = pa.array([row.tobytes() for row in code], pa.binary())
            out = table.select(["vec_id", "label"]).append_column("code", packed).append_column("error", pa.array(error))
            yield from out.combine_chunks().to_batches()

    schema = f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, label {vectors.schema['label'].dataType.simpleString()}"
    return vectors.select("vec_id", "label", "whole").mapInArrow(of, f"{schema}, code binary, error long")
