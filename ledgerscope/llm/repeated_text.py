"""Remove passages that an earlier document has already, by a depth-limited radix sort.

A suffix matters only through its first ``length`` bytes, its window. Passes order
windows by one digit after another, the most significant first, and go on with the
groups that still hold several documents; after the last digit, equal groups are
exactly the repeated windows. Most windows drop out in the first pass:

0. Whole texts that an earlier document has are settled first.
1. A window's first digit is the smallest hash among its short byte runs.
   Neighbouring windows mostly share it, so a document has few distinct values.
2. The second digit is the content of a stretch of windows with the same first digit.
   Equal stretches are settled together. Different ones can share a window only if
   they agree on the bytes before or behind the run that gave the first digit.
3. Where they do, the last digit is the content of each window.

Texts are never shuffled. A pass reads the documents where they lie, and each task
takes the stretches to look at from a file for its partition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.llm.files import discard, locate
from ledgerscope.llm.tables import join_groups, new_folder, stored

#: Bytes of the runs whose smallest hash is a window's first digit, at most.
RUN = 20
#: Bytes hashed at once; longer texts are worked on piece by piece.
PIECE = 1 << 18
#: Documents a task holds at once.
DOCS_AT_ONCE = 1000
#: Rows a task gathers before it passes them on.
ROWS_AT_ONCE = 1 << 16
#: Low bits of ``monotonically_increasing_id`` that count the rows of a partition.
ROW_BITS = 33
BYTE_CODES = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64)
BASE = 0x9E3779B97F4A7C15
MASK = (1 << 64) - 1


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base & MASK, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


class Pieces:
    """Content hashes of any stretch of a text, from sums over its bytes."""

    power = inverse = None

    def __init__(self, data: np.ndarray):
        if Pieces.power is None:
            Pieces.power, Pieces.inverse = _powers(BASE, PIECE * 2), _powers(pow(BASE, -1, 1 << 64), PIECE * 2)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_CODES[data] * self.power[:len(data)], out=self.sums[1:])

    def hashes(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        x = (self.sums[end] - self.sums[start]) * self.inverse[:len(self.sums)][start]
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x ^ (x >> np.uint64(32))


def _sliding(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum over each ``width`` neighbours."""
    done = 1
    while 2 * done <= width:
        x, done = np.minimum(x[:-done], x[done:]), 2 * done
    return np.minimum(x[:len(x) - (width - done)], x[width - done:]) if width > done else x


def _pieces(data: np.ndarray, length: int) -> Iterator[tuple[int, Pieces, np.ndarray, np.ndarray]]:
    """(offset, content hashes, hash of each run, first digit of each window) per piece; a window starts in one piece."""
    run = min(RUN, length)
    for at in range(0, len(data) - length + 1, PIECE):
        part = Pieces(data[at:at + PIECE + length - 1])
        n = len(part.sums) - 1
        runs = part.hashes(slice(0, n - run + 1), slice(run, n + 1))
        yield at, part, runs, _sliding(runs, length - run + 1)


def _stretches(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and number of windows of each stretch with the same first digit."""
    start = np.flatnonzero(np.r_[True, first[1:] != first[:-1]])
    return start, np.diff(np.r_[start, len(first)])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), DOCS_AT_ONCE):
            yield batch.slice(at, DOCS_AT_ONCE)


def _texts(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [np.frombuffer(t.as_buffer(), np.uint8) if t.is_valid else np.zeros(0, np.uint8) for t in batch.column("data")]


def _bounds(listed: dict[str, np.ndarray], batch: pa.RecordBatch) -> list[slice]:
    """Where the listed rows of each text of a batch lie."""
    at = batch.column("at").to_numpy()
    return [slice(*x) for x in zip(np.searchsorted(listed["at"], at).tolist(), np.searchsorted(listed["at"], at, "right").tolist())]


def _repeated(key: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether a row's key already occurs with a smaller owner."""
    order = np.lexsort((owner, key))
    begins = np.r_[True, key[order][1:] != key[order][:-1]] if len(key) else np.zeros(0, bool)
    smallest = owner[order][begins][np.cumsum(begins) - 1] if len(key) else owner
    out = np.empty(len(key), bool)
    out[order] = owner[order] > smallest
    return out


def _per_partition(rows: DataFrame, job: str) -> str:
    """Write rows with a place ``at`` to one folder per partition of the documents."""
    folder = new_folder(rows.sparkSession, job)
    part = rows.withColumn("part", F.shiftright("at", ROW_BITS))
    part.repartition("part").sortWithinPartitions("part", "at").write.partitionBy("part").parquet(folder)
    return folder


def _own_rows(folder: str, columns: list[str]) -> dict[str, np.ndarray]:
    """The rows that ``_per_partition`` stored for this task."""
    files, path = locate(f"{folder}/part={TaskContext.get().partitionId()}")
    found = [f.path for f in files.get_file_info(fs.FileSelector(path, allow_not_found=True)) if f.path.endswith(".parquet")]
    tables = []
    for name in found:
        with files.open_input_file(name) as f:
            tables.append(pq.ParquetFile(f).read(columns=columns))
    if not tables:
        return {c: np.zeros(0, np.int64) for c in columns}
    table = pa.concat_tables(tables).sort_by("at")
    return {c: table[c].to_numpy() for c in columns}


def _batch(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({k: v.view(np.int64) if v.dtype == np.uint64 else v for k, v in columns.items()})


def _join(parts: list[np.ndarray], kind: type = np.int64) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _copies(docs: DataFrame, length: int) -> DataFrame:
    """(at, start, count) of whole texts that an earlier document has too; no pass needs to look at them."""
    texts = docs.select("at", "rank", F.octet_length("data").alias("n"), F.sha2("data", 256).alias("digest")).filter(F.col("n") >= length)
    first = texts.groupBy("digest").agg(F.min("rank").alias("first"), F.count("*").alias("copies")).filter("copies > 1")
    return join_groups(texts, stored(first, "repeats-copied"), "digest", "copies").filter("rank > first").select("at", F.lit(0).cast("long").alias("start"), (F.col("n") - length + 1).cast("long").alias("count"))


def _first_pass(docs: DataFrame, length: int, copies: str) -> DataFrame:
    """(at, digit) of first digits that occur in several documents, ``copies`` left out.

    Where a batch holds a digit several times, all its documents have the answer; one
    row alone asks the other batches. So no digit is common after this.
    """
    def digits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = _own_rows(copies, ["at"])
        for batch in _parts(batches):
            own = [np.unique(_join([first[_stretches(first)[0]] for *_, first in _pieces(data, length)], np.uint64))
                   if known.start == known.stop else np.zeros(0, np.uint64) for data, known in zip(_texts(batch), _bounds(listed, batch))]
            digit = _join(own, np.uint64)
            place = np.repeat(batch.column("at").to_numpy(), [len(d) for d in own])
            order = np.argsort(digit, kind="stable")
            digit, place = digit[order], place[order]
            same = digit[1:] == digit[:-1]
            shared = np.r_[False, same] | np.r_[same, False] if len(digit) else np.zeros(0, bool)
            asks = ~np.r_[False, same][:len(digit)]
            yield _batch(digit=np.r_[digit[shared], digit[asks]], at=np.r_[place[shared], place[asks]],
                         known=np.r_[np.ones(shared.sum(), bool), np.zeros(asks.sum(), bool)])

    rows = docs.select("at", "data").mapInArrow(digits, "digit long, at long, known boolean").withColumn("alone", F.when(F.col("known"), F.col("at")))
    group = Window.partitionBy("digit", "alone")
    several = rows.withColumn("low", F.min("at").over(group)).withColumn("high", F.max("at").over(group)).filter("known OR low != high")
    return several.select("at", "digit")


def _sides(part: Pieces, runs: np.ndarray, digit: np.ndarray, start: np.ndarray, count: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """What surrounds the run that gave a stretch its digit: the content of half a window's other bytes on either side.

    A window covers one of the two sides at least. A side that no window of the stretch
    covers is 0. 32 bits do, as a chance match only means that a stretch is looked at. ``tied`` stretches hold several runs with that hash, so no one place.
    """
    run = min(RUN, length)
    side, width = -(-(length - run) // 2), count + length - run
    at = np.arange(width.sum()) + np.repeat(start - np.cumsum(width) + width, width)
    same, begins = runs[at] == np.repeat(digit, width), np.cumsum(width) - width
    place = np.maximum.reduceat(np.where(same, at, 0), begins)
    before, behind = place - side >= start, place + run + side <= start + count - 1 + length
    left, right = np.zeros(len(start), np.uint64), np.zeros(len(start), np.uint64)
    left[before] = part.hashes(place[before] - side, place[before])
    right[behind] = part.hashes(place[behind] + run, place[behind] + run + side)
    short = lambda side: (side >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return {"left": short(left), "right": short(right), "tied": np.add.reduceat(same.astype(np.int64), begins) > 1}


def _pass(docs: DataFrame, folder: str, columns: list[str], rows_of: Callable, more: str = "") -> DataFrame:
    """The rows that ``rows_of`` finds in the listed stretches of each text, with the text's rank and place.

    ``settled`` rows repeat a row of an earlier document read by the same task.
    """
    def flush(found: list[tuple[int, int, dict]]) -> pa.RecordBatch:
        own = {c: np.concatenate([f[2][c] for f in found]) for c in found[0][2]}
        sizes = [len(f[2]["digit"]) for f in found]
        rank, at = (np.repeat(np.array([f[k] for f in found], np.int64), sizes) for k in (0, 1))
        return _batch(rank=rank, at=at, settled=_repeated(own["digit"] ^ (own["content"] * np.uint64(BASE)), rank), **own)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = _own_rows(folder, columns)
        found, size = [], 0
        for batch in _parts(batches):
            for rank, at, data, own in zip(batch.column("rank").to_pylist(), batch.column("at").to_pylist(), _texts(batch), _bounds(listed, batch)):
                if own.start < own.stop:
                    for rows in rows_of(data, {c: v[own] for c, v in listed.items()}):
                        found.append((rank, at, rows))
                        size += len(rows["digit"])
                        if size >= ROWS_AT_ONCE:
                            yield flush(found)
                            found, size = [], 0
        if found:
            yield flush(found)

    schema = "rank long, at long, settled boolean, digit long, content long, start long, count long" + more
    rows = docs.select("at", "rank", "data").mapInArrow(read, schema)
    return rows.withColumn("alone", F.when(F.col("settled"), F.col("at")))


def _repeated_before() -> Column:
    """Whether an earlier document has a row's content."""
    return F.col("settled") | (F.min("rank").over(Window.partitionBy("digit", "alone", "content")) < F.col("rank"))


def _may_share_windows(rows: DataFrame) -> DataFrame:
    """The stretches some of whose windows a stretch with other content may hold.

    Contents are compared by their extremes, which are aggregated before the shuffle and
    joined back: no task has to hold all stretches with a common digit.
    """
    def differ(name: str, *by: str) -> DataFrame:
        groups = rows.groupBy("digit", *by).agg(F.min("content").alias("low"), F.max("content").alias("high"), F.max("tied").alias("any_tied"))
        several = groups.filter("low != high").filter(" AND ".join(f"{side} != 0" for side in by) or "any_tied")
        return several.select("digit", *by, F.lit(True).alias(name))

    joined = rows.join(differ("as_tied"), "digit", "left")
    for side in ("left", "right"):
        joined = joined.join(differ(f"as_{side}", side), ["digit", side], "left")
    return joined.filter("as_tied OR as_left OR as_right")


def remove_repeats(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a ``length``-byte string that a document with a smaller id also holds.

    Strings are compared on the input, as UTF-8 bytes within documents. Returns doc_id,
    n_bytes, n_removed, n_spans (maximal removed runs) and kept, the remaining bytes,
    which may end within a character. NULL texts are empty. Rows with the same id do
    not cut each other; a NULL id counts as the largest.

    ``docs`` must give the same partitions and row order each time, as table scans do.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("at"), F.col(id_col).alias("doc_id"), F.coalesce(F.col(id_col), F.lit((1 << 63) - 1)).alias("rank"), F.col(text_col).cast("binary").alias("data"))

    def stretches(data: np.ndarray, own: dict) -> Iterator[dict]:
        digits = own["digit"].view(np.uint64)
        for at, part, runs, first in _pieces(data, length):
            start, count = _stretches(first)
            take = np.isin(first[start], digits)
            start, count = start[take], count[take]
            if len(start):
                yield {"digit": first[start], "content": part.hashes(start, start + count + length - 1), "start": start + at, "count": count,
                       **_sides(part, runs, first[start], start, count, length)}

    def windows(data: np.ndarray, own: dict) -> Iterator[dict]:
        for begin, count in zip(own["start"].tolist(), own["count"].tolist()):
            _, part, _, first = next(_pieces(data[begin:begin + count + length - 1], length))
            start = np.arange(count)
            yield {"digit": first, "content": part.hashes(start, start + length), "start": start + begin, "count": np.ones(count, np.int64)}

    def kept(found: DataFrame, job: str) -> tuple[DataFrame, str]:
        folder = new_folder(docs.sparkSession, job)
        found.write.parquet(folder)
        return docs.sparkSession.read.schema(found.schema).parquet(folder), folder

    copies = stored(_copies(rows, length), "repeats-copies")
    known = _per_partition(copies, "repeats-copies")
    shared = _per_partition(_first_pass(rows, length, known), "repeats-digit")
    second = _pass(rows, shared, ["at", "digit"], stretches, ", left int, right int, tied boolean")
    second, second_folder = kept(second.withColumn("repeated", _repeated_before()).drop("rank", "settled", "alone"), "repeats-stretch")
    places = ["at", "start", "count"]
    settled = stored(second.filter("repeated").select(places), "repeats-settled")
    mixed = _per_partition(_may_share_windows(second.filter("NOT repeated")).select(places), "repeats-mixed")
    # The last pass writes most; what only the earlier ones needed makes room for it.
    for folder in (known, shared, second_folder):
        discard(folder)
    third = _pass(rows, mixed, places, windows).withColumn("repeated", _repeated_before())
    removed = _per_partition(settled.union(third.filter("repeated").select(places)).union(copies), "repeats-removed")
    discard(mixed)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = _own_rows(removed, ["at", "start", "count"])
        for batch in _parts(batches):
            out = []
            for data, own in zip(_texts(batch), _bounds(listed, batch)):
                if own.start == own.stop:
                    out.append((len(data), 0, 0, data.tobytes()))
                    continue
                edges = np.zeros(len(data) + 1, np.int64)
                np.add.at(edges, listed["start"][own], 1)
                np.add.at(edges, listed["start"][own] + listed["count"][own] + length - 1, -1)
                gone = np.cumsum(edges[:-1]) > 0
                out.append((len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()), data[~gone].tobytes()))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return rows.select("at", "doc_id", "data").mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
