"""Count greedy longest-match word pieces in linear time, without building the pieces.

The vocabulary is a trie with failure links. Where a word leaves the trie, the link leads to
the node for what remains after the longest pieces are taken off, and the number of pieces
taken is stored with the link. So every character is read once, however often pieces end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

WORD_END = "</w>"
# Counts of so many different words are kept in each Python process.
CACHED_WORDS = 600_000


class PieceCounter:
    """The automaton for a vocabulary of pieces, which may start anywhere in a word.

    Words are counted together with ``end``, a single symbol for the end of a word.
    """

    def __init__(self, pieces: list[str], end: str = "\n"):
        self.end = end
        self.next: list[dict[str, int]] = [{}]
        whole = [False]
        for piece in pieces:
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][char]
            whole[node] = node > 0
        # Breadth first, so that the shorter strings that a link needs are done.
        self.link, self.popped = [-1] * len(self.next), [0] * len(self.next)
        level = [0]
        while level:
            deeper = []
            for node in level:
                for char, child in self.next[node].items():
                    deeper.append(child)
                    if whole[child]:
                        self.link[child], self.popped[child] = 0, 1
                        continue
                    at, count = self.link[node], self.popped[node]
                    while at >= 0 and char not in self.next[at]:
                        at, count = self.link[at], count + self.popped[at]
                    if at >= 0:
                        self.link[child], self.popped[child] = self.next[at][char], count
            level = deeper

    def count(self, word: str) -> int:
        """The number of pieces of ``word``; 1 (an unknown word) if pieces can't spell it."""
        node = total = 0
        for char in word + self.end:
            while char not in self.next[node]:
                total += self.popped[node]
                node = self.link[node]
                if node < 0:
                    return 1
            node = self.next[node][char]
        while node:
            total += self.popped[node]
            node = self.link[node]
            if node < 0:
                return 1
        return total


class TextCounter(dict):
    """Piece counts by string between white space, for a tokenizer file with word ends.

    The tokenizer's own rules normalize a string and split it into words.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        pieces = self.tokenizer.get_vocab(with_added_tokens=False)
        self.pieces = PieceCounter([p.removesuffix(WORD_END) + "\n" * p.endswith(WORD_END) for p in pieces])

    def __missing__(self, chunk: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        normal = self.tokenizer.normalizer.normalize_str(chunk)
        words = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)
        self[chunk] = total = sum(self.pieces.count(word) for word, _ in words)
        return total

    def count(self, text: str) -> int:
        return sum(map(self.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def text_counter(path: str) -> TextCounter:
    """One counter per file and Python process, so that tasks share the known words."""
    return TextCounter(path)


def count_pieces(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Per document: doc_id and n_pieces, the greedy longest-match pieces of its whole text.

    ``tokenizer_path`` names a tokenizer file whose pieces mark word ends and whose rules
    drop white space; it must be readable on every executor. A null or blank text has no
    pieces. Every row is counted by itself; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = text_counter(tokenizer_path)
        for batch in batches:
            counts = [counter.count(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(counts, pa.int64())], names=["doc_id", "n_pieces"])

    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, n_pieces long")
