"""Counting word pieces with a longest-match automaton.

A vocabulary's pieces form a trie.  Greedy longest-match splitting normally backs up when
the trie ends; instead every node has a failure link to the node reached after its text's
finished pieces are taken off, and the number of those pieces.  A word is then read once,
character by character, and its pieces are counted without being built.  Counts of words
seen before are cached, up to a fixed number.

Defined results: a NULL or empty text has no words and no pieces; a character outside the
vocabulary counts as one piece for each of its UTF-8 bytes; repeated rows are counted each.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.arrow_rows import map_slices
from riverbed.sources.tables import read_table

WORD_START = "▁"

COUNT_SCHEMA = "doc_id bigint, n_words bigint, n_tokens bigint"


class PieceCounter:
    """Greedy longest-match piece counts of words over ``pieces``.

    A piece that starts a word begins with ``WORD_START``, as in vocabularies of
    subword units; a word is matched with that sign before it."""

    def __init__(self, pieces: Iterable[str], most_cached: int = 300_000):
        #: For every node its children, failure link (None: no way on) and pieces taken off.
        self.children: list[dict[str, int]] = [{}]
        self.failure: list[int | None] = [None]
        self.popped: list[int] = [0]
        pieces = {p for p in pieces if p}
        whole = {0: False}
        for piece in pieces | {c for p in pieces for c in p}:
            node = 0
            for char in piece:
                if char not in self.children[node]:
                    self.children[node][char] = len(self.children)
                    whole[len(self.children)] = False
                    self.children.append({})
                    self.failure.append(None)
                    self.popped.append(0)
                node = self.children[node][char]
            whole[node] = True
        self._link(whole)
        self.most_cached = most_cached
        self.known: dict[str, int] = {}

    def _link(self, whole: dict[int, bool]) -> None:
        """Links of longer texts follow from those of their prefixes."""
        queue = deque([0])
        while queue:
            parent = queue.popleft()
            for char, node in self.children[parent].items():
                queue.append(node)
                if whole[node]:
                    self.failure[node], self.popped[node] = 0, 1
                    continue
                count, at = self.popped[parent], self.failure[parent]
                while at is not None and char not in self.children[at]:
                    count += self.popped[at]
                    at = self.failure[at]
                if at is not None:
                    self.failure[node], self.popped[node] = self.children[at][char], count

    def count(self, word: str) -> int:
        """Pieces of one word."""
        known = self.known.get(word)
        if known is not None:
            return known
        children, failure, popped = self.children, self.failure, self.popped
        total = node = 0
        for char in WORD_START + word:
            while char not in children[node]:
                if node == 0:
                    total += len(char.encode("utf-8", "surrogatepass"))
                    break
                total += popped[node]
                node = failure[node]
            else:
                node = children[node][char]
        while node:
            total += popped[node]
            node = failure[node]
        if len(self.known) >= self.most_cached:
            self.known.clear()
        self.known[word] = total
        return total


@cache
def load_pieces(vocabulary: str) -> tuple[str, ...]:
    """The ordinary pieces of a sentencepiece model file, without control, unknown and
    byte pieces."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=vocabulary)
    return tuple(model.id_to_piece(i) for i in range(model.get_piece_size())
                 if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)))


def count_tokens(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Words (between white space) and word pieces of every document, one row per input row.

    ``vocabulary`` is the path of a sentencepiece model that every executor can read; its
    pieces are matched greedily, longest first."""

    def start():
        counter = PieceCounter(load_pieces(vocabulary))

        def count(batch):
            words = [(t or "").split() for t in batch.column("text").to_pylist()]
            return {"doc_id": batch.column("doc_id"), "n_words": list(map(len, words)),
                    "n_tokens": [sum(map(counter.count, w)) for w in words]}
        return count

    return map_slices(docs.select(F.col("doc_id").cast("long"), "text"), start, COUNT_SCHEMA)


def token_count_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Piece counts of all documents of a folder.  ``tokenizers`` is the folder of
    vocabulary files, by default the one that ``TOKENIZER_DIR`` names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_tokens(read_table(spark, root, "documents"), f"{folder}/piece_bpe_32k.model")
