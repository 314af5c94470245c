"""Packing tokenized documents into training sequences of several lengths.

Sequences are at most ``window`` tokens long.  Documents are cut into full windows, and
what is left of each is routed to the shortest context size that holds it.  The tiers are
packed from the longest down: each left piece opens a sequence of its tier's length, the gap behind it is
filled with the largest pieces of shorter tiers that fit, and the last gap with the head of
one that does not.  Every sequence is thereby full, and its length, a power of two, needs no
padding.  What a task has left at its end goes to sequences of ever smaller powers of two.

Sequences are dealt to step groups, each of one length and of the same number of tokens, so
that training steps cost alike.  Each task packs its own rows with a bounded buffer: nothing
is shuffled, and a task that is run again gives the same pieces.

Defined results: a NULL or empty text is a document of the end token alone; repeated rows
are packed each; texts of any length are packed whole; an empty table has no pieces.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from bisect import bisect_right, insort
from collections import Counter
from functools import cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbed.llm.arrow_rows import arrow_schema
from riverbed.sources.tables import read_table

ID_BYTES = 4

PIECE_SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
                "sequence_id bigint, offset bigint, sequence_length bigint, step_group bigint")


#: Where a letter or digit meets a sign, the vocabulary's pre-tokenizer always splits.
_WORD_END = re.compile(rb"(?<=[a-z0-9])(?=[!-/:-@\[-`{-~])")


def _byte_signs() -> dict[int, str]:
    """The printable character that stands for each byte in byte-level vocabularies:
    printable Latin-1 stands for itself, the rest follow from code point 256 on."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) if b in own else chr(256 + rest.index(b)) for b in range(256)}


class WordEncoder:
    """Token ids of texts, as little-endian unsigned 32-bit bytes.

    The vocabulary lower-cases, and never joins text across white space or from a word to
    the signs after it.  So texts are cut there, and each part is encoded once and looked
    up when it comes again; at most about ``most_cached`` parts are kept."""

    def __init__(self, vocabulary: str, most_cached: int = 250_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model
        self.signs = _byte_signs()
        self.most_cached = most_cached
        self.known: dict[bytes, bytes] = {}

    def _part(self, part: bytes) -> bytes:
        word = part.decode()
        if word.isalpha() and "\u03a3" not in word:  # that letter's lower case depends on its place
            word = unicodedata.normalize("NFC", word).lower()
            if word.isalpha():
                found = self.model.tokenize(word.encode().decode("latin-1").translate(self.signs))
                return b"".join([t.id.to_bytes(ID_BYTES, "little") for t in found])
        return self._whole(word)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        if "<|" in text:  # may be a special token, which is taken as written
            return self._whole(text)
        known = self.known
        if len(known) > self.most_cached:
            known.clear()
        parts = _WORD_END.sub(b" ", text.encode("utf-8", "replace").lower()).split()
        for part in set(parts).difference(known):
            known[part] = self._part(part)
        return b"".join(map(known.__getitem__, parts))


@cache
def _encoder(vocabulary: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return WordEncoder(vocabulary)


class TierPacker:
    """Packs one task's documents.  Pieces are ``(length, number, doc_id, start, ids,
    doc_tokens)``; their running number makes them sortable and the order reproducible."""

    def __init__(self, first_id: int, window: int = 2048, shortest: int = 256, step_windows: int = 16,
                 buffer_windows: int = 256):
        if window & (window - 1) or shortest & (shortest - 1) or shortest > window:
            raise ValueError("window and shortest must be powers of two, shortest the smaller")
        self.window, self.step_tokens = window, step_windows * window
        self.buffer_tokens = buffer_windows * window
        self.tiers = [window]
        while self.tiers[-1] > shortest:
            self.tiers.append(self.tiers[-1] // 2)
        self.first_id, self.sequences = first_id, 0
        self.step_groups, self.filled = {}, Counter()
        self.waiting: list[tuple] = []
        self.tokens = self.pieces = 0
        self.out: list[tuple] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        total = len(ids) // ID_BYTES
        at = 0
        while total - at >= self.window:
            self._close([(self.window, 0, doc_id, at, ids, total)])
            at += self.window
        if at < total:
            self._wait((total - at, self.pieces, doc_id, at, ids, total))
            self.pieces += 1
            self.tokens += total - at
            if self.tokens >= self.buffer_tokens:
                self.pack(self.buffer_tokens // 4)

    def _wait(self, piece: tuple) -> None:
        insort(self.waiting, piece)

    def _close(self, pieces: list[tuple]) -> None:
        """Write out a sequence and put it into the open step group of its length."""
        length = sum(p[0] for p in pieces)
        number = self.first_id + self.sequences
        self.sequences += 1
        if self.filled[length] % self.step_tokens == 0:
            self.step_groups[length] = number
        self.filled[length] += length
        offset = 0
        for size, _, doc_id, start, ids, total in pieces:
            crc = zlib.crc32(memoryview(ids)[start * ID_BYTES:(start + size) * ID_BYTES])
            self.out.append((doc_id, start, size, crc, total, number, offset, length, self.step_groups[length]))
            offset += size

    def _fill(self, length: int) -> None:
        """A sequence of ``length`` tokens from the largest waiting pieces that fit; the
        rest comes from the head of a longer one."""
        pieces, gap = [], length
        while gap:
            at = bisect_right(self.waiting, (gap, float("inf")))
            size, number, doc_id, start, ids, total = self.waiting.pop(at - 1 if at else 0)
            if size > gap:
                self._wait((size - gap, number, doc_id, start + gap, ids, total))
                size = gap
            pieces.append((size, number, doc_id, start, ids, total))
            gap -= size
        self.tokens -= length
        self._close(pieces)

    def pack(self, keep: int) -> None:
        """Pack waiting pieces, longest tier first, until ``keep`` tokens or fewer wait."""
        while self.tokens > keep and self.tokens >= self.tiers[-1]:
            longest = self.waiting[-1][0]
            tier = next(t for t in reversed(self.tiers) if t >= longest)
            while tier > self.tokens:
                tier //= 2
            self._fill(tier)

    def finish(self) -> None:
        """Pack all that waits; the last tokens go to ever smaller powers of two."""
        self.pack(0)
        while self.tokens:
            self._fill(1 << (self.tokens.bit_length() - 1))

    def taken(self) -> list[tuple]:
        """The pieces written since the last call."""
        out, self.out = self.out, []
        return out


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int = 1, window: int = 2048,
                   shortest: int = 256, step_windows: int = 16) -> DataFrame:
    """One row for every piece of a document in a sequence.

    ``vocabulary`` is a tokenizers file that every executor can read; ``end_id`` ends each
    document.  ``start`` counts the document's ids before the piece and ``offset`` the
    sequence's.  ``step_group`` gathers sequences of one length for one training step of
    ``step_windows * window`` tokens."""
    schema = arrow_schema(PIECE_SCHEMA)
    end = end_id.to_bytes(ID_BYTES, "little")

    def run(batches):
        encoder = _encoder(vocabulary)
        packer = TierPacker(TaskContext.get().partitionId() << 33, window, shortest, step_windows)

        def written():
            rows = packer.taken()
            columns = list(zip(*rows)) or [[]] * len(schema)
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column("text").to_pylist()]
                for doc_id, text in zip(part.column("doc_id").to_pylist(), texts):
                    packer.add(doc_id, encoder.encode(text) + end)
                yield written()
        packer.finish()
        yield written()

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECE_SCHEMA)


def packing_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Pieces of all documents of a folder in sequences of at most 2048 tokens.
    ``tokenizers`` is the folder of vocabulary files, by default the one that
    ``TOKENIZER_DIR`` names."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(read_table(spark, root, "documents"), f"{folder}/word_bpe_49k.json")
