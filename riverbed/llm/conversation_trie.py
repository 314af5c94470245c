"""A trie over conversations: which beginnings they share, and what sharing them saves.

Every distinct sequence of first turns is a node.  Each task builds a z-fast trie of its own
conversations: chains of nodes are kept as one compacted node, found through a hash table by
its handle, the prefix whose length is divisible by the largest power of two within the
chain.  A conversation's exit node is thus found in a number of look-ups that grows with the
logarithm of its length.  Chains are then expanded, and the nodes of all tasks are added up
by the digests of their prefixes, so a beginning that very many conversations share is one
row of each task.

Sums over subtrees need no walk over the tree.  Each node belongs to the smallest
conversation that runs through it; a conversation adds what its own nodes hold to all nodes
above them, and these sums are grouped by node.

Defined results: turns are ordered by ``turn``, NULL first, and by their content among
equals; a NULL role or text is empty; rows without ``conv_id`` are left out; other columns
are ignored; an empty table has no nodes.  The prefix digests of one conversation, 24 bytes a
turn, are held in memory; its texts are not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbed.llm.arrow_rows import arrow_schema
from riverbed.session import work_dir

WORD = r"[^\x20\x09-\x0D]+"
ROOT = bytes(16)

PATH_SCHEMA = "conv_id bigint, depth bigint, node binary, words bigint, n_convs bigint, ends bigint"
DIGEST_SCHEMA = "node binary, first bigint, ids string"


def two_fattest(low: int, high: int) -> int:
    """The number in ``low < x <= high`` that is divisible by the largest power of two."""
    return high & (-1 << ((low ^ high).bit_length() - 1))


class Chain:
    """A compacted node: the nodes below depth ``top`` down to ``depth``, which the same
    conversations run through.  ``path`` and ``words`` are those of one of them, from the
    root on; ``convs`` end at ``depth``."""

    __slots__ = ("top", "depth", "path", "words", "convs", "parent", "children")

    def __init__(self, top: int, depth: int, path: list[bytes], words: list[int], parent: Chain | None):
        self.top, self.depth, self.path, self.words, self.parent = top, depth, path, words, parent
        self.convs: list[int] = []
        self.children: dict[bytes, Chain] = {}
        if parent:
            parent.children[path[top + 1]] = self

    @property
    def handle(self) -> bytes:
        return self.path[two_fattest(self.top, self.depth)]


class ZFastTrie:
    """Conversations, each given by the digests of its prefixes, the root's first, and the
    words of its turns."""

    def __init__(self):
        self.root = Chain(-1, 0, [ROOT], [0], None)
        self.handles: dict[bytes, Chain] = {}
        self.turns = 0

    def exit_chain(self, path: list[bytes]) -> Chain:
        """The chain that ``path`` leaves, or ends in."""
        chain, low, high = self.root, 0, len(path) - 1
        while low < high:
            at = two_fattest(low, high)
            found = self.handles.get(path[at])
            if found is None:
                high = at - 1
            elif found.depth < len(path) and found.path[found.depth] == path[found.depth]:
                chain, low = found, found.depth
            else:
                return found
        # All of this chain lies on the path; the next one may be left before its handle.
        return chain.children.get(path[low + 1], chain) if low + 1 < len(path) else chain

    def insert(self, conv_id: int, path: list[bytes], words: list[int]) -> None:
        chain, last = self.exit_chain(path), len(path) - 1
        low, high = max(chain.top, 0), min(chain.depth, last)
        while low < high:  # how far the two agree
            middle = (low + high + 1) // 2
            if chain.path[middle] == path[middle]:
                low = middle
            else:
                high = middle - 1
        if low < chain.depth:
            chain = self._split(chain, low)
        if low < last:
            chain = Chain(low, last, path, words, chain)
            self.handles[chain.handle] = chain
        chain.convs.append(conv_id)
        self.turns += last + 1

    def _split(self, chain: Chain, depth: int) -> Chain:
        """Cut a chain behind ``depth``; returns the upper part."""
        del self.handles[chain.handle]
        upper = Chain(chain.top, depth, chain.path, chain.words, chain.parent)
        chain.top, chain.parent = depth, upper
        upper.children[chain.path[depth + 1]] = chain
        self.handles[upper.handle], self.handles[chain.handle] = upper, chain
        return upper

    def expanded(self) -> Iterator[tuple]:
        """Rows of ``PATH_SCHEMA``.  The smallest conversation of each distinct sequence has
        one for every node on its path; ``n_convs`` stands in the row of the smallest that
        runs through the node.  Others have only the row of the node where they end."""
        chains = [self.root, *self.handles.values()]
        chains.sort(key=lambda c: c.depth, reverse=True)
        members = dict.fromkeys(chains, 0)
        owner = {c: min(c.convs, default=None) for c in chains}
        for chain in chains:
            members[chain] += len(chain.convs)
            if chain.parent:
                members[chain.parent] += members[chain]
                above = owner[chain.parent]
                owner[chain.parent] = owner[chain] if above is None else min(above, owner[chain])
        for end in chains:
            for conv_id in end.convs:
                yield conv_id, end.depth, end.path[end.depth], end.words[end.depth], 0, 1
            if end.convs:
                first, chain = min(end.convs), end
                while chain:
                    n = members[chain] if owner[chain] == first else 0
                    for depth in range(chain.depth, chain.top, -1):
                        yield first, depth, chain.path[depth], chain.words[depth], n, 0
                    chain = chain.parent


def _paths(turns: DataFrame, conversations: DataFrame | None, most_turns: int) -> DataFrame:
    """The expanded rows of every task's trie."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", F.regexp_count(text, F.lit(WORD)).alias("words"),
                        F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text))).alias("said"))
    if conversations is not None:
        nothing = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in ("turn", "words", "said")]
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long"), *nothing))
    schema = arrow_schema(PATH_SCHEMA)

    def run(batches):
        trie, current, path, words = ZFastTrie(), None, [ROOT], [0]

        def written():
            rows = list(trie.expanded())
            for at in range(0, len(rows), 10_000):
                columns = zip(*rows[at:at + 10_000])
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)],
                                                 schema=schema)

        for batch in batches:
            for conv_id, said, n in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "said", "words"))):
                if conv_id != current:
                    if current is not None:
                        trie.insert(current, path, words)
                        if trie.turns > most_turns:
                            yield from written()
                            trie = ZFastTrie()
                    current, path, words = conv_id, [ROOT], [0]
                if said is not None:
                    path.append(hashlib.blake2b(path[-1] + said, digest_size=16).digest())
                    words.append(n)
        if current is not None:
            trie.insert(current, path, words)
            yield from written()

    return (rows.where(F.col("conv_id").isNotNull()).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "said").mapInArrow(run, PATH_SCHEMA))


def _digests(ends: DataFrame, ids_held: int = 2000) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.
    The ids are sorted over all tasks and joined to short lists there; one task then hashes
    the lists of a node as they come, since such a hash cannot be computed in parts."""

    def join(batches):
        node, ids = None, []
        for batch in batches:
            out = []
            for key, conv_id in zip(batch.column("node").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (key != node or len(ids) == ids_held):
                    out.append((node, ids[0], ",".join(map(str, ids))))
                    ids = []
                node = key
                ids.append(conv_id)
            yield _batch(out, DIGEST_SCHEMA)
        if ids:
            yield _batch([(node, ids[0], ",".join(map(str, ids)))], DIGEST_SCHEMA)

    def digest(batches):
        node, sha = None, None
        for batch in batches:
            out = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids")):
                if key != node:
                    if sha:
                        out.append((node, sha.hexdigest()))
                    node, sha = key, hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(ids.as_py().encode())
            yield _batch(out, "node binary, ends_sha256 string")
        if sha:
            yield _batch([(node, sha.hexdigest())], "node binary, ends_sha256 string")

    lists = (ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
             .mapInArrow(join, DIGEST_SCHEMA))
    return (lists.repartition("node").sortWithinPartitions("node", "first")
            .mapInArrow(digest, "node binary, ends_sha256 string"))


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    schema = arrow_schema(ddl)
    columns = zip(*rows) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None,
                      most_turns: int = 500_000) -> DataFrame:
    """One row for every distinct sequence of first turns, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; ``conversations`` may list
    the ``conv_id`` of conversations that need not have turns.  A node is named by its
    ``depth`` and the smallest ``conv_id`` that begins with it; ``parent_conv_id`` names its
    parent.  ``n_convs`` counts the conversations that begin with it, ``n_children`` and
    ``n_leaves`` the next nodes and the childless ones of its subtree (itself, if it has no
    children).  ``saved_tokens`` are the words that the subtree's turns need not be repeated
    for, and ``ends_sha256`` stands for the conversations that end here.  A task's trie is
    written out once it has taken in ``most_turns`` turns."""
    spark, path = turns.sparkSession, f"{work_dir(turns.sparkSession, 'conversations')}/paths"
    _paths(turns, conversations, most_turns).write.parquet(path)
    stored = spark.read.parquet(path)
    paths = stored.where("ends = 0")
    owned = (stored.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("words").alias("words"),
        F.sum("n_convs").alias("n"), F.sum("ends").alias("n_ends"))
        .select("conv_id", "depth", ((F.col("n") - 1) * F.col("words")).alias("saves"),
                (F.col("n") == F.col("n_ends")).cast("long").alias("leaf"), F.lit(1).alias("own")))
    # Windows over one conversation: from a node down to the end, and one step either way.
    order = Window.partitionBy("conv_id").orderBy("depth")
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    shares = paths.join(owned, ["conv_id", "depth"], "left").select(
        "conv_id", "depth", "node", "n_convs", F.lag("node").over(order).alias("parent"),
        F.coalesce(F.lead("own").over(order), F.lit(0)).alias("child"),
        F.coalesce(F.sum("saves").over(below), F.lit(0)).alias("saves"),
        F.coalesce(F.sum("leaf").over(below), F.lit(0)).alias("leaves"))
    nodes = shares.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"),
        F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"), F.sum("leaves").alias("n_leaves"),
        F.sum("saves").alias("saved_tokens"))
    nodes.write.parquet(f"{path}-nodes")
    nodes = spark.read.parquet(f"{path}-nodes")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = _digests(stored.where("ends = 1").select("node", "conv_id"))
    return (nodes.join(parents, "parent", "left").join(ends, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
