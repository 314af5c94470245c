"""Storing token ids so that any of them can be read by itself.

Ids are written as directly addressable codes.  An id's lowest byte goes to the first level;
if more of it is left, a bit says so, and the next byte goes to the next level, and so on.
Small ids thus take one byte.  The number of bits set before a token, which a directory gives
for every 512 tokens, is its place on the next level: one token is read from one byte and
one bit a level, without decoding its neighbours.

The store is a folder of Parquet files, so any file system that Spark writes to can hold it,
and a task that runs twice leaves one copy.  Documents are in ascending order of their id, in
shards of whole documents.  A row is a shard: its number within its ``part``, the tokens
before it there, the ids and ends of its documents, and for each level the bytes
(``chunks``), bits (``more``) and directory (``ranks``).

Defined results: a NULL or empty text is the end token alone; documents without an id come
first, repeated ids in an order given by their texts; texts of any length are stored whole;
other columns are ignored; an empty table gives an empty store.
"""

from __future__ import annotations

import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.session import work_dir
from riverbed.sources.tables import read_table

RANK_BYTES = 64  # one directory entry for so many bytes of bits

SHARD_SCHEMA = ("part bigint, shard bigint, tokens_before bigint, tokens bigint, doc_ids array<bigint>, "
                "ends array<bigint>, chunks array<binary>, more array<binary>, ranks array<binary>")
_ARROW = pa.schema([(c, pa.int64()) for c in ("part", "shard", "tokens_before", "tokens")]
                   + [(c, pa.list_(pa.int64())) for c in ("doc_ids", "ends")]
                   + [(c, pa.list_(pa.binary())) for c in ("chunks", "more", "ranks")])


class _Parts(dict):
    """The ids of parts of texts, encoded when first asked for."""

    #: A word and the signs behind it, which no token joins.
    WORD_AND_SIGNS = re.compile(r"( ?[^\W\d_]+)([!-/:-@\[-`{-~]+)")

    def __init__(self, vocabulary: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.model = self.tokenizer.model
        # Printable Latin-1 stands for itself, other bytes for the characters from 256 on.
        own = {*range(33, 127), *range(161, 173), *range(174, 256)}
        rest = [b for b in range(256) if b not in own]
        self.signs = {b: chr(b) if b in own else chr(256 + rest.index(b)) for b in range(256)}

    def __missing__(self, part: bytes) -> bytes:
        text = part.decode()
        if text.removeprefix(" ").isalpha():  # a single word to the vocabulary
            ids = [t.id for t in self.model.tokenize(part.decode("latin-1").translate(self.signs))]
            found = np.array(ids, "<u4").tobytes()
        elif two := self.WORD_AND_SIGNS.fullmatch(text):
            found = self[two[1].encode()] + self[two[2].encode()]
        else:
            found = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[part] = found
        return found


class ByteEncoder:
    """Token ids of texts by a byte-level vocabulary, as little-endian unsigned 32-bit bytes.

    Such vocabularies never join what white space parts: a blank belongs to the word behind
    it.  Texts are cut there, and each part is encoded once and looked up when it comes
    again; at most about ``most_cached`` parts are kept."""

    #: White space but for blanks and line breaks, and the sign used here between parts.
    OTHER_SPACE = re.compile("[\0\t\v\f\r\x1c-\x1f\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
    #: Where any text may be cut: before a single blank or line break.
    CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")

    def __init__(self, vocabulary: str, most_cached: int = 500_000):
        self.known, self.most_cached = _Parts(vocabulary), most_cached

    def encode(self, text: str) -> bytes:
        """The ids of one text."""
        data = text.encode("utf-8", "replace")
        if any(run in data for run in (b"  ", b"\n\n", b" \n", b"\n ")) or self.OTHER_SPACE.search(text):
            parts = [p.encode() for p in self.CUT.split(data.decode())]
        else:
            parts = data.replace(b" ", b"\0 ").replace(b"\n", b"\0\n\0").split(b"\0")
        if len(self.known) > self.most_cached:
            self.known.clear()
        return b"".join(map(self.known.__getitem__, parts))


@cache
def _encoder(vocabulary: str) -> ByteEncoder:
    """One encoder for all tasks that a Python worker runs."""
    return ByteEncoder(vocabulary)


def to_codes(ids: np.ndarray) -> tuple[list[bytes], list[bytes], list[bytes]]:
    """The levels of a list of ids: their bytes, their continuation bits and directories."""
    chunks, more, ranks = [], [], []
    left = ids.astype(np.uint32)
    while True:
        chunks.append((left & 255).astype(np.uint8).tobytes())
        left = left >> 8
        goes_on = left > 0
        bits = np.packbits(goes_on, bitorder="little")
        ones = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), RANK_BYTES), dtype=np.int64)
        more.append(bits.tobytes())
        ranks.append((np.cumsum(ones) - ones).astype("<u4").tobytes())
        left = left[goes_on]
        if not len(left):
            return chunks, more, ranks


def from_codes(chunks: list[bytes], more: list[bytes]) -> np.ndarray:
    """All ids of a shard."""
    ids = np.frombuffer(chunks[0], np.uint8).astype(np.uint32)
    at = np.arange(len(ids))
    for level in range(1, len(chunks)):
        bits = np.unpackbits(np.frombuffer(more[level - 1], np.uint8), count=len(at), bitorder="little")
        at = at[bits.view(bool)]
        ids[at] |= np.frombuffer(chunks[level], np.uint8).astype(np.uint32) << np.uint32(8 * level)
    return ids


def code_at(chunks: list[bytes], more: list[bytes], ranks: list[bytes], at: int) -> int:
    """The id at place ``at`` of a shard, from one byte and one bit of each of its levels."""
    token = 0
    for level, (data, bits, directory) in enumerate(zip(chunks, more, ranks)):
        token |= data[at] << (8 * level)
        if not bits[at >> 3] >> (at & 7) & 1:
            break
        block = (at >> 3) // RANK_BYTES
        before = int.from_bytes(bits[block * RANK_BYTES:(at >> 3) + 1], "little")
        before &= (1 << (at - block * RANK_BYTES * 8)) - 1
        at = int.from_bytes(directory[4 * block:4 * block + 4], "little") + before.bit_count()
    return token


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end_id: int = 0,
                 shard_tokens: int = 1 << 16) -> None:
    """Store the token ids of all texts at ``path``, which must not exist.

    ``vocabulary`` is a tokenizers file that every executor can read; ``end_id`` ends each
    document.  A shard is closed once it has ``shard_tokens`` tokens."""
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        encoder, part = _encoder(vocabulary), TaskContext.get().partitionId()
        shard = before = size = 0
        doc_ids, held = [], []

        def closed():
            ids = np.frombuffer(b"".join(held), "<u4")
            ends = np.cumsum([len(h) // 4 for h in held])
            row = [part, shard, before, len(ids), doc_ids, ends, *to_codes(ids)]
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, _ARROW)], schema=_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                held.append(encoder.encode(text.as_py() or "") + end)
                doc_ids.append(doc_id.as_py())
                size += len(held[-1]) // 4
                if size >= shard_tokens:
                    yield closed()
                    shard, before, size = shard + 1, before + size, 0
                    doc_ids, held = [], []
        if held:
            yield closed()

    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(run, SHARD_SCHEMA).write.parquet(path))


def _part_starts(shards: DataFrame) -> DataFrame:
    """The tokens before each part; one row for every task that wrote the store."""
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (shards.groupBy("part").agg(F.sum("tokens").alias("tokens"))
            .select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_start")))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents: ``doc_id``, ``start`` (the tokens of all documents before it),
    ``n_tokens`` and ``ids``, as little-endian unsigned 32-bit numbers."""
    shards = spark.read.parquet(path)
    ddl = "part bigint, doc_id bigint, before bigint, n_tokens bigint, ids binary"

    def run(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = {c: batch.column(c)[i].as_py() for c in batch.schema.names}
                ids, ends = from_codes(row["chunks"], row["more"]).astype("<u4"), np.array(row["ends"])
                starts = np.concatenate([[0], ends[:-1]])
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * len(ends), pa.int64()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "before": row["tokens_before"] + starts,
                    "n_tokens": ends - starts,
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())})

    found = shards.select("part", "tokens_before", "doc_ids", "ends", "chunks", "more").mapInArrow(run, ddl)
    # One row a part: bounded by the number of tasks that wrote the store.
    return (found.join(F.broadcast(_part_starts(shards)), "part")
            .select("doc_id", (F.col("part_start") + F.col("before")).alias("start"), "n_tokens", "ids"))


def tokens_at(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """Single tokens of stored documents: for rows of ``doc_id`` and ``place`` (from 0), the
    ``token`` there.  Places that a document does not have, and documents that the store does
    not have, give no row; a repeated id gives one for each of its documents."""
    shards = spark.read.parquet(path)
    previous = F.when(F.col("i") > 0, F.get("ends", F.col("i") - 1)).otherwise(F.lit(0))
    places = (shards.select("part", "shard", "ends", F.posexplode("doc_ids").alias("i", "doc_id"))
              .select("part", "shard", "doc_id", previous.alias("first"), F.get("ends", F.col("i")).alias("end")))
    asked = (wanted.select(F.col("doc_id").cast("long"), F.col("place").cast("long")).join(places, "doc_id")
             .withColumn("at", F.col("first") + F.col("place"))
             .where((F.col("place") >= 0) & (F.col("at") < F.col("end"))))
    codes = shards.select("part", "shard", "chunks", "more", "ranks")

    def run(batches):
        for batch in batches:
            for row in batch.select(["doc_id", "place", "at", "chunks", "more", "ranks"]).to_pylist():
                token = code_at(row["chunks"], row["more"], row["ranks"], row["at"])
                yield pa.RecordBatch.from_pydict(
                    {"doc_id": [row["doc_id"]], "place": [row["place"]], "token": [token]})

    return asked.join(codes, ["part", "shard"]).mapInArrow(run, "doc_id bigint, place bigint, token bigint")


def token_store_job(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Store the token ids of all documents of a folder and read them back; the ids of each
    document are given by their checksum.  ``tokenizers`` is the folder of vocabulary files,
    by default the one that ``TOKENIZER_DIR`` names."""
    folder, path = tokenizers or os.environ["TOKENIZER_DIR"], f"{work_dir(spark, 'token_store')}/tokens"
    write_tokens(read_table(spark, root, "documents"), f"{folder}/byte_bpe_50k.json", path)
    return read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
