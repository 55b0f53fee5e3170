"""Remove lines that many documents share, such as menus, notices and boilerplate.

Only hashes of lines are shuffled: they are range-partitioned and sorted by hash, document
and position, so that all places of a line follow each other. The result is one compressed
bitmap of kept lines for each document that loses any, not a second copy of the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendlens.llm.arrays import text_groups
from trendlens.llm.storage import stored
from trendlens.session import broadcast_if_small

BLANK = b" \t\n\x0b\x0c\r"


def row_key() -> Column:
    """Tells apart rows that share a doc_id but not their text."""
    return F.xxhash64("doc_id", "text")


def line_hashes(text: bytes, min_chars: int) -> Iterator[tuple[int, int]]:
    """(position, hash) of each line that has a key: stripped, A-Z in lower case, long enough."""
    for position, line in enumerate(text.split(b"\n")):
        key = line.strip(BLANK).lower()
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode("utf-8", "replace")) >= min_chars):
            yield position, xxhash.xxh3_64_intdigest(key)


def _lines(docs: DataFrame, min_chars: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_groups(batch, "text"):
                raw, rows, places, hashes = data.tobytes(), [], [], []
                for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:]), first):
                    for position, value in line_hashes(raw[a:b], min_chars):
                        rows.append(row)
                        places.append(position)
                        hashes.append(value)
                found = batch.select(["doc_id", "row"]).take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*found.columns, pa.array(places, pa.int32()), pa.array(np.array(hashes, np.uint64).view(np.int64))],
                    names=["doc_id", "row", "position", "line"])

    rows = docs.select("doc_id", row_key().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, row long, position int, line long")


def _scan(lines: DataFrame, min_docs: int, keep_first: bool) -> DataFrame:
    """Read sorted lines once and return the places that are dropped or not yet decided.

    A line whose places all lie inside one batch is decided there. The first and last line
    of a batch may have more places next to it; these come back with ``open`` set.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            line, row = batch.column("line").to_numpy(), batch.column("row").to_numpy()
            new_line = np.append(True, line[1:] != line[:-1])
            new_doc = new_line | np.append(True, row[1:] != row[:-1])
            starts = np.flatnonzero(new_line)
            run_of = np.cumsum(new_line) - 1
            dropped = (np.add.reduceat(new_doc.astype(np.int64), starts) >= min_docs)[run_of]
            if keep_first:
                dropped &= ~new_line
            still_open = (run_of == 0) | (run_of == run_of[-1])
            wanted = pa.array(np.flatnonzero(dropped | still_open))
            yield pa.RecordBatch.from_arrays([*batch.take(wanted).columns, pa.array(still_open).take(wanted)],
                                             names=[*batch.schema.names, "open"])

    return lines.mapInArrow(run, T.StructType([*lines.schema.fields, T.StructField("open", T.BooleanType())]))


@F.pandas_udf(T.BinaryType())
def keep_bitmap(dropped: pd.Series) -> pd.Series:
    """A compressed bitmap up to the last dropped line: 1 keeps a line, 0 drops it."""
    def one(places):
        bits = np.ones(max(places) // 8 * 8 + 8, bool)
        bits[places] = False
        return zlib.compress(np.packbits(bits).tobytes())
    return dropped.map(one)


def line_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Bitmaps (doc_id, row, keep) of the documents that lose lines.

    Lines are compared after stripping ASCII white space at both ends and lower-casing
    A-Z. A line of at least ``min_chars`` characters found in ``min_docs`` documents or
    more is dropped everywhere; with ``keep_first``, its first place by doc_id and
    position stays. Documents that are repeated exactly count once.
    """
    lines = (_lines(docs, min_chars).repartitionByRange("line", "doc_id", "row")
             .sortWithinPartitions("line", "doc_id", "row", "position"))
    found = stored(_scan(lines, min_docs, keep_first), "line-places")
    undecided = found.where("open")
    counts = (undecided.groupBy("line", "doc_id", "row").agg(F.min("position").alias("position"))
              .groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.min(F.struct("doc_id", "row", "position")).alias("first"))
              .where(F.col("docs") >= min_docs))
    # A common line has places in many tasks; they stay there while the decided lines are few.
    late = undecided.join(broadcast_if_small(stored(counts, "line-counts")), "line")
    if keep_first:
        late = late.where(~F.struct("doc_id", "row", "position").eqNullSafe(F.col("first")))
    columns = ["doc_id", "row", "position"]
    return (found.where("NOT open").select(columns).union(late.select(columns))
            .groupBy("doc_id", "row").agg(keep_bitmap(F.collect_set("position")).alias("keep")))


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """The documents without their dropped lines, as (doc_id, text, n_lines, n_dropped)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lines, dropped = [], [], []
            for text, keep in zip(batch.column("text").to_pylist(), batch.column("keep").to_pylist()):
                parts = text.split("\n")
                lines.append(len(parts))
                if keep is not None:
                    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(parts)]
                    text = "\n".join([p for p, bit in zip(parts, bits) if bit] + parts[len(bits):])
                    dropped.append(int((bits == 0).sum()))
                else:
                    dropped.append(0)
                texts.append(text)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(texts, pa.string()), pa.array(lines, pa.int64()), pa.array(dropped, pa.int64())],
                names=["doc_id", "text", "n_lines", "n_dropped"])

    rows = docs.select("doc_id", row_key().alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    marks = bitmaps.select(F.col("doc_id").alias("marked_id"), F.col("row").alias("marked_row"), "keep")
    joined = rows.join(marks, (F.col("row") == F.col("marked_row")) & F.col("doc_id").eqNullSafe(F.col("marked_id")), "left")
    kind = rows.schema["doc_id"].dataType.simpleString()
    return joined.select("doc_id", "text", "keep").mapInArrow(run, f"doc_id {kind}, text string, n_lines long, n_dropped long")


def drop_shared_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Every document without the lines that ``line_bitmaps`` drops; one row per input row.

    A null or empty text has one empty line, which is kept.
    """
    return apply_bitmaps(docs, line_bitmaps(docs, min_docs, min_chars, keep_first))
