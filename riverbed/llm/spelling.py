"""Grouping spelling variants: words of a corpus that differ by one letter.

The words are indexed by bits: for every position and letter there is a bitset of the words
that have this letter there.  A word is looked up by walking over its letters once.  Four
bitsets follow it: the words without an error so far, and those with exactly one letter
replaced, left out or put in, which are compared at the same, the previous or the next
position.  Every step handles 64 words at a time.

Two words that differ by one edit share their first or their last half, so each is only
looked up among words that share one with it.  A group of very many such words is cut into
blocks, and every pair of blocks is a piece of work of its own; no task holds a whole group.

Defined results: words are runs of the letters A-Z, a-z and U+00C0 to U+00FF, lower-cased
from A to Z; NULL and empty texts have none; repeated rows count each; other columns are
ignored; an empty table has no words.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbed.llm.arrow_rows import arrow_schema
from riverbed.session import reliable_checkpoint

#: For each Latin-1 code: letters as they are, A to Z in lower case, all else a blank.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))

COUNT_SCHEMA = "word string, n bigint"
NEAR_SCHEMA = "word string, n_near bigint, form string, form_n bigint"


def words_of(text: str | None) -> list[bytes]:
    """The lower-cased words of a text, in Latin-1."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, min_letters: int = 6, min_count: int = 5,
                most_held: int = 500_000) -> DataFrame:
    """Words of at least ``min_letters`` letters that occur ``min_count`` times or more.
    Each task adds up its own words first, holding at most about ``most_held`` of them."""
    schema = arrow_schema(COUNT_SCHEMA)

    def run(batches):
        counts: Counter[bytes] = Counter()

        def held():
            words = pa.array([w.decode("latin-1") for w in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], schema=schema)

        for batch in batches:
            for text in batch.column("text"):
                counts.update([w for w in words_of(text.as_py()) if len(w) >= min_letters])
                if len(counts) > most_held:
                    yield held()
                    counts.clear()
        yield held()

    return (docs.select("text").mapInArrow(run, COUNT_SCHEMA).groupBy("word")
            .agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


#: A group of words that share a half, and the pair of its blocks that a cell compares.
HALF, CELL = ["at_end", "shorter", "half"], ["at_end", "shorter", "half", "a", "b"]


def _shared_halves(words: DataFrame) -> DataFrame:
    """Every word under the halves that a near word can share with it: for either length
    ``m`` that the ``shorter`` of the two may have, its first and its last ``m / 2`` letters."""
    size, halves = F.length("word"), []
    for shorter in (size, size - 1):
        letters = F.floor(shorter / 2).cast("int")
        for at_end, half in ((False, F.substring("word", F.lit(1), letters)), (True, F.right("word", letters))):
            halves.append(F.struct(F.lit(at_end).alias("at_end"), shorter.alias("shorter"), half.alias("half")))
    return words.select("word", "n", F.explode(F.array(*halves)).alias("key")).select("key.*", "word", "n")


def _cells(words: DataFrame, block: int) -> DataFrame:
    """The pieces of work: words to look up (``asks``) and words to find (``held``).  Words
    of a large group go to one of its blocks, and each pair of blocks is a cell."""
    halves = _shared_halves(words)
    large = (halves.groupBy(*HALF).agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > block)
             .select(*HALF, F.ceil(F.col("size") / block).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    return (halves.join(large, HALF, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
            .withColumn("own", own)
            .withColumn("pair", F.explode(F.array_distinct(F.concat(
                F.transform(others, lambda o: F.struct(F.col("own").alias("a"), o.alias("b"))),
                F.transform(others, lambda o: F.struct(o.alias("a"), F.col("own").alias("b")))))))
            .select(*HALF, "pair.a", "pair.b", "word", "n", (F.col("pair.a") == F.col("own")).alias("asks"),
                    (F.col("pair.b") == F.col("own")).alias("held")))


class PositionIndex:
    """Bitsets of words by position and letter, over the words of one block."""

    def __init__(self, words: list[str]):
        self.lengths = np.fromiter(map(len, words), np.int64, len(words))
        self.letters = letter_rows(words)
        self.row_bytes = -(-len(words) // 64) * 8
        longest = self.letters.shape[1]
        known, codes = np.unique(self.letters, return_inverse=True)
        self.codes = codes.reshape(self.letters.shape)
        # One row of bits for every position and letter, and rows for what lies outside.
        bits = np.zeros((longest + 2, len(known), self.row_bytes * 8), np.uint8)
        for at in range(longest):
            bits[at + 1, self.codes[:, at], np.arange(len(words))] = 1
        self.table = self._packed(bits)
        self.of_length = self._packed((self.lengths == np.arange(longest + 3)[:, None]).astype(np.uint8))

    def _packed(self, bits: np.ndarray) -> np.ndarray:
        packed = np.packbits(bits, axis=-1, bitorder="little")
        out = np.zeros((*packed.shape[:-1], self.row_bytes), np.uint8)
        out[..., :packed.shape[-1]] = packed
        return out.view(np.uint64)

    def near(self, asked: np.ndarray, half: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """For words of one length, given by their numbers: the bitsets of all words that
        differ from each by exactly one edit, and of those with the same first ``half``
        letters."""
        length = int(self.lengths[asked[0]])
        shape = (len(asked), self.row_bytes // 8)
        exact = np.full(shape, np.iinfo(np.uint64).max, np.uint64)
        replaced, missing, extra = (np.zeros(shape, np.uint64) for _ in range(3))
        first = exact
        for at in range(1, length + 1):
            letter = self.codes[asked, at - 1]
            same = self.table[at, letter]
            replaced = (replaced & same) | (exact & ~same)
            extra = (extra & self.table[at - 1, letter]) | exact      # the asked word has a letter more
            missing = (missing | exact) & self.table[at + 1, letter]  # the asked word lacks a letter
            exact = exact & same
            if at == half:
                first = exact
        found = ((replaced & self.of_length[length]) | (extra & self.of_length[length - 1])
                 | ((missing | exact) & self.of_length[length + 1]))
        return found, first


def letter_rows(words: list[str]) -> np.ndarray:
    """Code points of the words, one row each, zeros behind the end."""
    longest = max(map(len, words))
    return np.array(words, f"<U{longest}").view(np.uint32).reshape(len(words), longest)


def _first_bits(rows: np.ndarray) -> np.ndarray:
    """The number of the lowest bit set in each row."""
    at = np.argmax(rows != 0, axis=1)
    word = rows[np.arange(len(rows)), at]
    return at * 64 + np.bitwise_count((word & (~word + np.uint64(1))) - np.uint64(1)).astype(np.int64)


def near_words(cells: np.ndarray, at_end: np.ndarray, shorter: int, words: list[str],
               asks: np.ndarray, held: np.ndarray, at_once: int = 2048):
    """Look up the asked words of a block among the held words of their cells.  The rows are
    ordered by cell, and within it by falling count.  Yields the numbers of words with near
    ones, how many these are, and the number of the first of them.

    The block holds pairs whose ``shorter`` word has that length.  One that shares both
    halves counts under the first, not under the one at the end."""
    index = PositionIndex(words)
    members = (cells == np.arange(int(cells[-1]) + 1)[:, None]) & held
    of_cell = index._packed(members.astype(np.uint8))
    short = index._packed((index.lengths == shorter).astype(np.uint8))
    for length in (shorter, shorter + 1):
        every = np.flatnonzero(asks & (index.lengths == length))
        for at in range(0, len(every), at_once):
            asked = every[at:at + at_once]
            found, same_start = index.near(asked, shorter // 2)
            found &= of_cell[cells[asked]]
            if length > shorter:
                found &= short
            found[at_end[asked]] &= ~same_start[at_end[asked]]
            n = np.bitwise_count(found).sum(axis=1, dtype=np.int64)
            some = np.flatnonzero(n)
            if len(some):
                yield asked[some], n[some], _first_bits(found[some])


def _changes(table: pa.Table, columns: list[str]) -> np.ndarray:
    """Which rows differ from the one before in some column; the first always does."""
    new = np.zeros(table.num_rows, bool)
    new[0] = True
    for name in columns:
        values = table.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return new


def _look_up(cells: DataFrame, block: int) -> DataFrame:
    """Near words within every cell: their number and the most frequent of them."""
    schema = arrow_schema(NEAR_SCHEMA)

    def work(table: pa.Table):
        column = {c: table.column(c).to_numpy() for c in ("at_end", "n", "asks", "held")}
        words = table.column("word").to_pylist()
        numbers = np.cumsum(_changes(table, CELL)) - 1
        for asked, near, best in near_words(numbers, column["at_end"], table.column("shorter")[0].as_py(), words,
                                            column["asks"], column["held"]):
            yield pa.RecordBatch.from_arrays(
                [pa.array([words[i] for i in asked], pa.string()), pa.array(near, pa.int64()),
                 pa.array([words[i] for i in best], pa.string()), pa.array(column["n"][best], pa.int64())],
                schema=schema)

    def run(batches):
        # Whole cells of one length are gathered until they fill a block.
        waiting = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, table]).combine_chunks() if waiting else table
            new_length = _changes(waiting, ["shorter"])
            start = 0
            for i in np.flatnonzero(_changes(waiting, CELL))[1:].tolist():
                if i - start >= block or new_length[i]:
                    yield from work(waiting.slice(start, i - start))
                    start = i
            waiting = waiting.slice(start)
        if waiting:
            yield from work(waiting)

    dealt = cells.repartition(*CELL)
    order = ["shorter", *(c for c in CELL if c != "shorter"), F.desc("n"), "word"]
    return dealt.sortWithinPartitions(*order).mapInArrow(run, NEAR_SCHEMA)


def with_roots(words: DataFrame) -> DataFrame:
    """Add ``root``: where the forms of a word lead in the end.  Each round doubles the
    steps taken; a form is several times as frequent as its word, so few rounds are needed."""
    links = reliable_checkpoint(words.where(F.col("form").isNotNull())
                                .select("word", F.col("form").alias("root")))
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = reliable_checkpoint(links.join(onward, "root", "left"))
        links = further.select("word", F.coalesce("next", "root").alias("root"))
        if further.where(F.col("next").isNotNull()).isEmpty():
            break
    return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times: int = 5,
                      block: int = 4096) -> DataFrame:
    """One row for every word of the texts with at least ``min_letters`` letters and
    ``min_count`` occurrences (``n``).

    ``n_near`` counts the words that differ from it by one letter put in, left out or
    replaced.  ``form`` is the most frequent of them (the first by code points among equals)
    if it occurs at least ``times`` times as often, and ``form_n`` its count.  ``root`` is
    the end of the chain of forms, the word itself if it has none."""
    if min_letters < 4 or times < 2:
        raise ValueError("words need 4 letters or more, and a form at least twice the count")
    words = reliable_checkpoint(count_words(docs, min_letters, min_count))
    near = _look_up(_cells(words, block), block)
    none = F.lit(None)
    every = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), none.cast("string").alias("form"),
                         none.cast("long").alias("form_n"))
    best = F.min(F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("minus"), "form")))
    merged = (every.unionByName(near.withColumn("n", none.cast("long"))).groupBy("word")
              .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), best.alias("best")))
    enough = -F.col("best.minus") >= times * F.col("n")
    forms = reliable_checkpoint(merged.select(
        "word", "n", "n_near", F.when(enough, F.col("best.form")).alias("form"),
        F.when(enough, -F.col("best.minus")).alias("form_n")))
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
