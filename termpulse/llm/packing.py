"""Packing token sequences into rows of fixed length with little padding.

Documents become token ids with an end mark. Those longer than a row are cut
into row-sized pieces and a rest; nothing is lost. The pieces of a group of
documents are placed from the longest to the shortest, each into the row whose
free space is smallest among those that can take it. A segment tree over the
possible amounts of free space finds that row in a few steps. Each packed row
comes with its segment borders and the position of every token in its segment,
as attention kernels want them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termpulse.llm.byte_bpe import PATTERN, default_rank_file, read_ranks
from termpulse.llm.folders import file_system

#: Tokens in a packed row.
ROW_LENGTH = 2048
#: Packed together, in one task: as many documents as fill this many rows.
GROUP_ROWS = 512

PACKED = (
    "ids binary, n_ids int, segment_ends array<int>, position_resets array<int>, "
    "doc_ids array<long>, doc_offsets array<long>"
)


class FreeSpace:
    """Finds the least free space that is large enough.

    Leaf c of a segment tree says whether some row has c free places; an inner
    node says so of any leaf below it.
    """

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        self._mark(free)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return a row with the least free space from ``size`` up, and that space."""
        node = size + self.leaves
        while not self.any[node]:
            while node & 1:  # a right child: nothing larger under its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        free = node - self.leaves
        row = self.rows[free].pop()
        self._mark(free)
        return row, free

    def _mark(self, free: int) -> None:
        node = free + self.leaves
        self.any[node] = bool(self.rows[free])
        while node > 1:
            node >>= 1
            self.any[node] = self.any[2 * node] | self.any[2 * node + 1]


def best_fit(sizes: list[int], capacity: int) -> list[list[int]]:
    """Rows of item numbers: best fit by decreasing size. No size may exceed the capacity."""
    rows: list[list[int]] = []
    space = FreeSpace(capacity)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        row, free = space.take(sizes[item]) or (len(rows), capacity)
        if row == len(rows):
            rows.append([])
        rows[row].append(item)
        space.add(row, free - sizes[item])
    return rows


def pack(documents: list[tuple[int, np.ndarray]], row_length: int, padding: int) -> Iterator[tuple]:
    """Packed rows of (id, token ids) pairs, filled up with ``padding``; the columns are those of ``PACKED``."""
    pieces = [
        (doc_id, start, ids[start : start + row_length])
        for doc_id, ids in documents
        for start in range(0, len(ids), row_length)
    ]
    for row in best_fit([len(ids) for _, _, ids in pieces], row_length):
        parts = [pieces[i] for i in row]
        matrix_row = np.full(row_length, padding, dtype="<i4")
        ends = np.cumsum([len(ids) for _, _, ids in parts])
        n_ids = int(ends[-1])
        np.concatenate([ids for _, _, ids in parts], out=matrix_row[:n_ids])
        resets = [0, *ends[:-1].tolist()]
        yield matrix_row.tobytes(), n_ids, ends.tolist(), resets, [d for d, _, _ in parts], [s for _, s, _ in parts]


@lru_cache(maxsize=2)
def _encoding(rank_file: str):
    import tiktoken

    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=PATTERN, mergeable_ranks=read_ranks(rank_file), special_tokens={})


def packed_tokens(
    docs: DataFrame,
    row_length: int = ROW_LENGTH,
    rank_file: str | None = None,
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Packed rows of all documents.

    ``ids`` holds ``row_length`` little-endian 32-bit token ids, so that rows
    put together are a matrix. The first ``n_ids`` of them are from documents;
    end marks fill the rest and belong to no segment. ``segment_ends`` has the
    cumulative lengths of the row's segments and ``position_resets`` where
    positions start from 0 again. ``doc_ids`` and ``doc_offsets`` say which
    document a segment is from and with which of its tokens it begins. Every
    document ends with an end mark, the first id after the vocabulary, so an
    empty or null text has that one token. Groups of documents are packed where
    they are read, without a shuffle, and a group's size does not depend on the
    table's.
    """
    path = rank_file or default_rank_file()
    schema = PACKED

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = _encoding(path)
        waiting: list[tuple[int, np.ndarray]] = []
        n_waiting = 0

        def rows() -> pa.RecordBatch:
            columns = zip(*pack(waiting, row_length, encoding.n_vocab))
            kinds = [pa.binary(), pa.int32(), pa.list_(pa.int32()), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64())]
            names = [column.split()[0] for column in schema.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        for batch in batches:
            for doc_id, text_ in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoding.encode_ordinary(text_.as_py() or "")
                waiting.append((doc_id, np.array([*ids, encoding.n_vocab], dtype="<i4")))
                n_waiting += len(ids) + 1
                if n_waiting >= GROUP_ROWS * row_length:
                    yield rows()
                    waiting, n_waiting = [], 0
        if waiting:
            yield rows()

    return docs.select(F.col(id_column).cast("long"), F.col(text)).mapInArrow(packed, schema)


def write_matrices(packed: DataFrame, folder: str) -> DataFrame:
    """Write packed rows as matrix files under a new ``folder`` that all executors share; return their index.

    A file holds nothing but little-endian 32-bit ids, ``row_length`` of them a
    row, so it can be mapped into memory as a matrix. The index has the other
    columns of the rows, with ``file`` and ``row`` in it. A task writes under
    the name of its attempt and renames the file at the end, so one that runs
    again replaces its own file.
    """
    schema = "file string, row long, " + PACKED.partition(", ")[2]
    names = [column.split()[0] for column in schema.split(", ")]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = file_system(folder)
        task = TaskContext.get()
        name = f"part-{task.partitionId():06d}.ids"
        attempt = f"{path}/.{name}.{task.taskAttemptId()}"
        written = 0
        with fs.open_output_stream(attempt) as out:
            for batch in batches:
                for ids in batch.column("ids"):
                    out.write(ids.as_buffer())
                rows = pa.array(range(written, written + batch.num_rows), pa.int64())
                written += batch.num_rows
                files = pa.array([name] * batch.num_rows, pa.string())
                yield pa.RecordBatch.from_arrays([files, rows, *map(batch.column, names[2:])], names)
        fs.move(attempt, f"{path}/{name}")

    fs, path = file_system(folder)
    fs.create_dir(path, recursive=True)
    packed.mapInArrow(write, schema).write.parquet(f"{folder}/index")
    return packed.sparkSession.read.parquet(f"{folder}/index")
