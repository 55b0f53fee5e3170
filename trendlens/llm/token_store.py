"""Token ids in compressed byte planes, with an index of chunks.

A store is a folder with two Parquet tables, so any file system that Spark writes to can
hold it and half-written files never count:

* ``blocks``: up to ``BLOCK_IDS`` consecutive ids per row. The ids are 32-bit numbers; all
  their lowest bytes come first, then all second bytes and so on, and each of these four
  planes is compressed with zstandard. High bytes hardly vary, so their planes nearly vanish.
* ``index``: for each block, the position of its first id in the whole store.

Documents follow each other by doc_id. ``blocks.docs`` lists the documents with ids in a
block, so that one document can be read without the others.
"""

from __future__ import annotations

import json
import marshal
import re
import unicodedata
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import cache
from itertools import batched, chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import Sequence

from trendlens.llm.arrays import text_groups

BLOCK_IDS = 1 << 16
# Ids of so many different words are kept in each Python process.
CACHED_WORDS = 1_500_000
# Texts of about so many bytes are encoded together: each of their different words is looked up once.
TOGETHER = 4_000_000
# So many new words are given to the tokenizer at once; its answer takes far more memory than their ids.
NEW_WORDS = 20_000
# Stands between words that are encoded together; a control character that texts hardly hold.
MARK = "\x01"

# Below this character, composing changes nothing and lower case doesn't depend on the next letters.
LATIN = [chr(c) for c in range(0x300)]
BEYOND_LATIN = re.compile(f"[^{LATIN[0]}-{LATIN[-1]}]")
# How a common tokenizer cuts lower-case texts into pieces, and the same for Latin texts in Python's terms.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
LETTERS, NUMBERS = (re.escape("".join(c for c in LATIN if unicodedata.category(c)[0] == kind)) for kind in "LN")
LATIN_PIECES = re.compile(PIECES.replace(r"\p{L}", LETTERS).replace(r"\p{N}", NUMBERS).replace(r"\s", "\t-\r \x85\xa0"))

ENTRY = "struct<doc_id: {kind}, first: bigint, n_tokens: bigint>"


def cuts_lower_case(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer just composes characters, joins white space, lower-cases and encodes each of ``PIECES``."""
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None or not getattr(tokenizer.model, "end_of_word_suffix", None):
        return False
    rule, cut = (json.loads(part.__getstate__()) for part in (tokenizer.normalizer, tokenizer.pre_tokenizer))
    steps = rule["normalizers"] if rule["type"] == "Sequence" else [rule]
    spaces = {"type": "Replace", "pattern": {"Regex": "\\s+"}, "content": " "}
    return ({"type": "Lowercase"} in steps and all(s in ({"type": "NFC"}, spaces, {"type": "Lowercase"}) for s in steps)
            and cut["type"] == "Sequence" and cut["pretokenizers"] == [
                {"type": "Split", "pattern": {"Regex": PIECES}, "behavior": "Removed", "invert": True},
                {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}])


class WordEncoder:
    """Encodes texts word by word, looking up words seen before.

    Only for tokenizers that drop white space, where a text's ids are those of its words in
    a row. New words are encoded in few calls. Where the tokenizer's rule is known, they get
    only new pieces of Latin words, so a word isn't encoded again for its capitals or its comma.
    """

    def __init__(self, path: str):
        self.plain = None
        self.tokenizer = Tokenizer.from_file(path)
        # Words used lately, and those of the time before; what isn't used again goes.
        self.known: dict[str, bytes] = {}
        self.before: dict[str, bytes] = {}
        self.packed: bytes | None = None
        self.mark_id = self._ids(self.tokenizer, MARK)
        if cuts_lower_case(self.tokenizer):
            self.plain = Tokenizer.from_file(path)
            self.plain.normalizer = Sequence([])
            self.special = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
            # The last token of each piece has a suffix.
            self.is_last = np.zeros(self.plain.get_vocab_size(), bool)
            self.is_last[[i for t, i in self.plain.get_vocab().items() if t.endswith(self.plain.model.end_of_word_suffix)]] = True

    @contextmanager
    def at_work(self) -> Iterator[None]:
        """Keep the known words ready for use in the block only.

        A Python process outlives its task and may next work for another query, so between
        tasks the words are packed into a small part of their memory.
        """
        if self.packed is not None:
            (self.known, self.before), self.packed = marshal.loads(self.packed), None
        try:
            yield
        finally:
            self.packed = marshal.dumps((self.known, self.before))
            self.known, self.before = {}, {}
            pa.default_memory_pool().release_unused()

    def _ids(self, tokenizer: Tokenizer, text: str) -> np.ndarray:
        # The fast call leaves out the positions of tokens, which take as long as the ids.
        return np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _lower(self, text: str) -> str | None:
        """The text in lower case if it can be cut by ``LATIN_PIECES``."""
        if self.plain is None:
            return None
        lower = text.lower()
        if not lower.isascii() and BEYOND_LATIN.search(lower):
            return None
        # Special tokens are found before lower-casing, so none may arise from it.
        return None if any(token in lower for token in self.special) else lower

    def _keep(self, words: Iterable[str], ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        raw = ids.tobytes()
        self.known.update(zip(words, [raw[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist())], strict=True))

    def _learn_latin(self, words: set[str]) -> None:
        """Learn words of texts from ``_lower`` by their pieces; letters alone are one piece."""
        letters = set(filter(str.isalpha, words))
        cut = {word: LATIN_PIECES.findall(word) for word in words - letters}
        new = list(letters.union(chain.from_iterable(cut.values())).difference(self.known))
        for some in batched(new, NEW_WORDS):
            ids = self._ids(self.plain, " ".join(some))
            ends = np.flatnonzero(self.is_last[ids]) + 1
            self._keep(some, ids, np.append(0, ends[:-1]), ends)
        self.known.update([(word, b"".join(map(self.known.__getitem__, pieces))) for word, pieces in cut.items()])

    def _learn(self, words: tuple[str, ...]) -> None:
        ids = self._ids(self.tokenizer, f" {MARK} ".join(words))
        cuts = np.flatnonzero(ids == self.mark_id) if len(self.mark_id) == 1 else []
        if len(cuts) != len(words) - 1 or any(MARK in w for w in words):
            self.known.update((w, self._ids(self.tokenizer, w).tobytes()) for w in words)
        else:
            self._keep(words, ids, np.append(0, cuts + 1), np.append(cuts, len(ids)))

    def _look_up(self, words: list[str], latin: bool) -> list[bytes]:
        """The ids of different words."""
        new = set(words).difference(self.known)
        if new:
            if len(self.known) + len(new) > CACHED_WORDS // 2:
                self.before, self.known = self.known, {}
                new = set(words)
            again = new & self.before.keys()
            self.known.update((w, self.before[w]) for w in again)
            if latin:
                self._learn_latin(new - again)
            else:
                for some in batched(new - again, NEW_WORDS):
                    self._learn(some)
        return list(map(self.known.__getitem__, words))

    def _encode(self, texts: list[str], latin: bool) -> Iterator[bytes]:
        words = pc.split_pattern(pa.array([text.replace("\n", " ") for text in texts], pa.string()), " ")
        coded = words.flatten().dictionary_encode()
        found = self._look_up(coded.dictionary.to_numpy(zero_copy_only=False).tolist(), latin)
        ids = pa.array(found, pa.large_binary()).take(coded.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy()]
        raw = memoryview(ids.buffers()[2] or b"")
        return (bytes(raw[a:b]) for a, b in pairwise(ends.tolist()))

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        lower = list(map(self._lower, texts))
        latin = self._encode([low for low in lower if low is not None], True)
        others = self._encode([text for text, low in zip(texts, lower) if low is None], False)
        return [next(others if low is None else latin) for low in lower]

    def encode(self, text: str) -> bytes:
        return self.encode_all([text])[0]


@cache
def word_encoder(path: str) -> WordEncoder:
    """One encoder per file and Python process, so that tasks share the known words."""
    return WordEncoder(path)


def to_planes(ids: bytes) -> list[bytes]:
    """Each byte position of the 32-bit ids as one compressed plane."""
    planes = np.ascontiguousarray(np.frombuffer(ids, np.uint8).reshape(-1, 4).T)
    packer = zstandard.ZstdCompressor(level=1)
    return [packer.compress(plane.tobytes()) for plane in planes]


def from_planes(planes: list[bytes]) -> bytes:
    reader = zstandard.ZstdDecompressor()
    rows = [np.frombuffer(reader.decompress(plane), np.uint8) for plane in planes]
    return np.stack(rows, axis=1).tobytes()


def _blocks(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Encode documents in their order within each partition and cut the ids into blocks."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    entry = ENTRY.format(kind=kind)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_path)
        with encoder.at_work():
            yield from encoded(encoder, batches)

    def encoded(encoder: WordEncoder, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4").tobytes()
        held, length, first, block, entries, schema = [], 0, 0, 0, [], None

        def rows(ids, shard, present):
            return pa.RecordBatch.from_pylist(
                [{"shard": shard, "block": block, "first": first, "n_ids": len(ids) // 4, "planes": to_planes(ids), "docs": present}],
                schema=schema)

        for batch in batches:
            if schema is None:
                place = pa.struct([("doc_id", batch.schema.field("doc_id").type), ("first", pa.int64()), ("n_tokens", pa.int64())])
                schema = pa.schema([("shard", pa.int32()), ("block", pa.int32()), ("first", pa.int64()), ("n_ids", pa.int64()),
                                    ("planes", pa.list_(pa.binary())), ("docs", pa.list_(place))])
            texts = batch.column("text")
            coded = chain.from_iterable(encoder.encode_all(texts[a:b].to_pylist()) for a, b, *_ in text_groups(batch, "text", TOGETHER))
            for doc_id, ids, shard in zip(batch.column("doc_id").to_pylist(), coded, batch.column("shard").to_pylist()):
                ids += end
                entries.append({"doc_id": doc_id, "first": first + length // 4, "n_tokens": len(ids) // 4})
                held.append(ids)
                length += len(ids)
                if length >= 4 * BLOCK_IDS:
                    flat = b"".join(held)
                    cut = 0
                    while length - cut >= 4 * BLOCK_IDS:
                        last = first + BLOCK_IDS
                        yield rows(flat[cut:cut + 4 * BLOCK_IDS], shard, [e for e in entries if e["first"] < last])
                        cut, first, block = cut + 4 * BLOCK_IDS, last, block + 1
                        entries = [e for e in entries if e["first"] + e["n_tokens"] > first]
                    held, length = [flat[cut:]], length - cut
        if length:
            yield rows(b"".join(held), shard, entries)

    return docs.mapInArrow(run, "shard int, block int, first long, n_ids long, planes array<binary>, "
                                f"docs array<{entry}>")


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Encode every whole text and write the ids, in order of doc_id, to a new store at ``path``.

    ``end_id`` follows the ids of each document. A null text is empty and a null doc_id
    comes first; rows that repeat a doc_id are separate documents; other columns are
    ignored. The tokenizer file must be readable on every executor.
    """
    spark = docs.sparkSession
    order = ["doc_id", "tie"]
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("tie"))
            .repartitionByRange(*order).sortWithinPartitions(*order)
            .select("doc_id", "text", F.spark_partition_id().alias("shard")))
    _blocks(rows, tokenizer_path, end_id).write.parquet(f"{path}/blocks")
    blocks = spark.read.parquet(f"{path}/blocks").select("shard", "block", "first", "n_ids")
    # One row per shard: as many as the write had partitions.
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = (blocks.groupBy("shard").agg(F.sum("n_ids").alias("ids"))
              .select("shard", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("shard_start")))
    (blocks.join(shards, "shard").select("shard", "block", (F.col("shard_start") + F.col("first")).alias("start"), "n_ids")
     .write.parquet(f"{path}/index"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a store: doc_id, start (ids before it), n_tokens and ids (32-bit, little-endian)."""
    blocks = spark.read.parquet(f"{path}/blocks")
    index = spark.read.parquet(f"{path}/index").select("shard", "block", "start")
    rows = blocks.join(index, ["shard", "block"]).select("start", "first", "n_ids", "planes", "docs")
    kind = blocks.schema["docs"].dataType.elementType["doc_id"].dataType.simpleString()

    def parts(whole: bool) -> DataFrame:
        """The documents that lie in one block, or the pieces of the others."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    low, high, moved = row["first"], row["first"] + row["n_ids"], row["start"] - row["first"]
                    wanted = [d for d in row["docs"] if (low <= d["first"] and d["first"] + d["n_tokens"] <= high) == whole]
                    if not wanted:
                        continue
                    ids = from_planes(row["planes"])
                    spans = [(max(low, d["first"]), min(high, d["first"] + d["n_tokens"])) for d in wanted]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([d["doc_id"] for d in wanted], batch.schema.field("docs").type.value_type.field("doc_id").type),
                         pa.array([d["first"] + moved for d in wanted], pa.int64()), pa.array([d["n_tokens"] for d in wanted], pa.int64()),
                         pa.array([a for a, _ in spans], pa.int64()),
                         pa.array([ids[4 * (a - low):4 * (b - low)] for a, b in spans], pa.binary())],
                        names=["doc_id", "start", "n_tokens", "place", "ids"])
        return rows.mapInArrow(run, f"doc_id {kind}, start long, n_tokens long, place long, ids binary")

    def join(pieces: pd.DataFrame) -> pd.DataFrame:
        pieces = pieces.sort_values("place")
        return pieces.head(1)[["doc_id", "start", "n_tokens"]].assign(ids=b"".join(pieces["ids"]))

    columns = f"doc_id {kind}, start long, n_tokens long, ids binary"
    return (parts(True).drop("place")
            .union(parts(False).groupBy("start").applyInPandas(join, columns)))
