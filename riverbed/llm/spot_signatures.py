"""Document fingerprints from spot signatures (Theobald, Siddharth and Paepcke, 2008).

Common words are anchors spread evenly through running text; the chain of content words
after an anchor is a signature.  Where content words go on beyond the chain, as in lists, tables,
code and other languages, the rest is cut before words chosen by their hash, and every piece is
a signature too.  So all content words count, and an edit changes only the signatures around it.
A document's fingerprint is its set of signatures, each as a 32-bit number, and the
likeness of two fingerprints is their Jaccard similarity.  Everything is column expressions,
so the work stays in Spark's own operators.

Similar documents are found within partitions of set lengths: sets whose lengths differ too
much cannot be similar, so each set meets only those of its own and the next partition, and
only over its rarest signatures; the rest is pruned before any Jaccard is computed.

Defined results: a NULL text counts as empty; a text without words has an empty fingerprint,
which is like (1.0) other empty ones and unlike (0.0) the rest; a text's start counts as an
anchor, so every other text has a signature; equal texts have equal fingerprints; rows that
share a ``doc_id`` follow each other in the order of their texts' hashes; a NULL ``doc_id``
comes last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverbed.operators.identity import dense_ids
from riverbed.session import reliable_checkpoint
from riverbed.sources.tables import read_table

#: Frequent function words of English, German, French and Spanish.
ANCHORS = """a al als an and are as au auch auf aus avec bei by ce como con dans das de del dem den der des die
    du e een ein eine el elle en er es est et for from für had has have he his i il im in is ist it la las le les
    lo los mais mit ne nicht no not of on or os ou par para pas per por pour que qui se sich sie son su sur that
    the this to un und una une uno von war was were which with y you zu zum zur à""".split()

_LETTER = r"[\p{L}\p{N}]"
#: One in so many words begins a new piece of a long run of content words.
_PIECE_WORDS = 8


def _signature_patterns(anchors: list[str], chain: int) -> tuple[str, str]:
    """An anchor (or the text's start) with up to ``chain`` content words after it, and, as
    group 1, the content words that follow a full chain."""
    anchor = rf"(?:{'|'.join(sorted(anchors))})(?!{_LETTER})"
    content = rf"[^\p{{L}}\p{{N}}]*+(?!{anchor}){_LETTER}++"
    start = rf"(?:^|(?<!{_LETTER}){anchor})"
    return rf"{start}(?:{content}){{1,{chain}}}+", rf"{start}(?:{content}){{{chain}}}+((?:{content})++)"


def _number(value: Column) -> Column:
    return F.pmod(F.xxhash64(value), F.lit(2**32))


def _pieces(runs: Column) -> Column:
    """Numbers of the pieces of runs of words, cut before words chosen by their hash."""
    words = F.transform(runs, lambda run: F.regexp_extract_all(run, F.lit(rf"{_LETTER}++"), F.lit(0)))
    begins = lambda w: F.filter(F.sequence(F.lit(1), F.size(w)), lambda i: (i == 1) | (
        F.pmod(F.xxhash64(F.get(w, i - 1)), F.lit(_PIECE_WORDS)) == 0))
    cut = F.transform(words, lambda w: F.struct(w.alias("words"), begins(w).alias("at")))
    return F.flatten(F.transform(cut, lambda c: F.transform(c["at"], lambda i, k: _number(
        F.slice(c["words"], i, F.coalesce(F.get(c["at"], k + 1), F.size(c["words"]) + 1) - i)))))


def signatures(text: Column, anchors: list[str] | None = None, chain: int = 3) -> Column:
    """The sorted distinct signatures of a text as 32-bit numbers."""
    near, beyond = _signature_patterns(anchors or ANCHORS, chain)
    spots = F.transform(F.regexp_extract_all(F.lower(text), F.lit(near), F.lit(0)), _number)
    rest = _pieces(F.regexp_extract_all(F.lower(text), F.lit(beyond), F.lit(1)))
    return F.array_sort(F.array_distinct(F.concat(spots, rest)))


def fingerprint(spots: Column) -> Column:
    """Signatures as text: hexadecimal numbers with commas between them."""
    return F.concat_ws(",", F.transform(spots, lambda s: F.lower(F.hex(s))))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets; 1.0 if both are empty."""
    shared = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - shared
    return F.when(either == 0, F.lit(1.0)).otherwise(shared / either)


def _constants(values: list, kind: str) -> Column:
    """A constant array, folded into the plan as one value."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast(f"array<{kind}>")


def _stretches(docs: DataFrame, rows: int, most: int) -> Column:
    """The number of a row's stretch of ids, from the largest ids on; NULL ids have the last.
    Borders are quantiles, so stretches have like sizes however the ids are spread."""
    count = min(docs.count() // rows, most) + 1
    shares = _constants([i / count for i in range(1, count)], "double") if count > 1 else F.array(F.lit(0.5))
    found = docs.agg(F.percentile_approx("doc_id", shares, 10 * most)).first()[0] or [0]
    borders = _constants(sorted(set(found)), "bigint")
    # A binary search: how many borders lie below the id.
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(found).bit_length()))])
    below = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(borders, at + step - 1) < F.col("doc_id"), at + step).otherwise(at))
    return F.when(F.col("doc_id").isNotNull(), F.lit(len(found)) - below).otherwise(len(found) + 1)


def with_next(docs: DataFrame, columns: list[str], prefix: str = "next_", rows: int = 2000,
              most_stretches: int = 20_000) -> DataFrame:
    """Adds ``columns`` of the next row in descending ``doc_id``; the last row's is the first.

    ``docs`` has a 64-bit ``tie`` column that orders rows of one id.  Rows are dealt to
    stretches of ids with about ``rows`` rows each, or more if that would take over
    ``most_stretches``.  The first row of each stretch also visits the stretch before it, so
    neighbours are found without a global sort and the rows are shuffled once."""
    placed = docs.withColumn("_at", _stretches(docs, rows, most_stretches).cast("long"))
    order = [F.col("doc_id").desc_nulls_last(), F.col("tie")]
    # One short row for each stretch: its first document and the stretch before it.
    heads = (placed.groupBy("_at").agg(F.min_by(F.struct("doc_id", "tie"), F.struct(
        F.col("doc_id").isNull(), F.bitwise_not("doc_id"), F.col("tie"))).alias("_head")))
    heads = reliable_checkpoint(dense_ids(heads, ["_at"], "_no"))
    count = heads.count()
    before = heads.select((F.pmod(F.col("_no") + 1, F.lit(count))).alias("_no"), F.col("_at").alias("_before"))
    visits = heads.join(before, "_no").select(F.col("_head.doc_id").alias("_id"), F.col("_head.tie").alias("_tie"), "_before")
    same = placed["doc_id"].eqNullSafe(visits["_id"]) & (placed["tie"] == visits["_tie"])
    stays = F.struct(F.col("_at").alias("at"), F.lit(False).alias("visits"))
    visit = F.struct(F.col("_before").alias("at"), F.lit(True).alias("visits"))
    # ``most_stretches`` short rows at most are broadcast.
    spread = (placed.join(F.broadcast(visits), same, "left")
              .withColumn("_place", F.explode(F.when(F.col("_before").isNull(), F.array(stays)).otherwise(F.array(stays, visit))))
              .drop("_id", "_tie", "_before", "_at"))
    along = Window.partitionBy("_place.at").orderBy("_place.visits", *order)
    found = spread.withColumn("_next", F.lead(F.struct(*columns)).over(along))
    return (found.where(~F.col("_place.visits"))
            .select(*docs.columns, *[F.col(f"_next.{c}").alias(prefix + c) for c in columns]))


def similar_documents(spotted: DataFrame, least: float = 0.8) -> DataFrame:
    """``(doc_id, other_id, likeness)`` of the pairs of rows with a likeness of ``least`` or more.

    ``spotted`` is ``(doc_id, spots)`` with one row for each distinct fingerprint.  Partition
    p holds set lengths from ``least ** -p`` on, so similar sets are in the same or in
    neighbouring partitions."""
    sets = reliable_checkpoint(spotted.where(F.size("spots") > 0).withColumn("n", F.size("spots")))
    spots = sets.select("doc_id", "n", F.explode("spots").alias("spot"))
    common = reliable_checkpoint(spots.groupBy("spot").agg(F.count("*").alias("df")))
    ranked = F.array_sort(F.collect_list(F.struct("df", "spot")))
    # Similar sets share one of their rarest signatures, as many as may differ and one more.
    rare = (spots.join(common, "spot").groupBy("doc_id", "n").agg(ranked.alias("r"))
            .withColumn("r", F.expr(f"slice(r, 1, n - CAST(ceil({least} * n - 1e-9) AS INT) + 1)"))
            .select("doc_id", "n", F.explode("r.spot").alias("spot"))
            .withColumn("part", F.floor(F.log(F.col("n").cast("double")) / F.log(F.lit(1 / least)) + 1e-9)))
    rare = reliable_checkpoint(rare)
    other = (rare.withColumn("part", F.explode(F.array("part", F.col("part") - 1)))
             .select(F.col("doc_id").alias("other_id"), F.col("n").alias("other_n"), "spot", "part"))
    near = (F.col("n") >= least * F.col("other_n") - 1e-9) & (
        (F.col("n") < F.col("other_n")) | (F.col("n") == F.col("other_n")) & (F.col("doc_id") < F.col("other_id")))
    pairs = rare.join(other, ["spot", "part"]).where(near).select("doc_id", "other_id").distinct()
    texts = sets.select("doc_id", "spots")
    return (pairs.join(texts, "doc_id").join(texts.select(F.col("doc_id").alias("other_id"), F.col("spots").alias("other_spots")), "other_id")
            .select("doc_id", "other_id", likeness(F.col("spots"), F.col("other_spots")).alias("likeness"))
            .where(F.col("likeness") >= least))


def fingerprint_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents of a folder and of edited versions of them.

    An edited text ends with the start of the next document's instead of its own last
    third; the fingerprint's likeness to the edited text's and to the next document's tell
    how well it withstands edits and keeps documents apart."""
    text = F.coalesce("text", F.lit(""))
    docs = (read_table(spark, root, "documents").select(F.col("doc_id").cast("long"), text.alias("text"))
            .withColumns({"tie": F.xxhash64("text"), "spots": signatures(F.col("text"))}))
    cut = F.floor(F.length("text") / 3).cast("int")
    edited = F.concat(F.col("text").substr(F.lit(1), F.length("text") - cut), F.col("next_text").substr(F.lit(1), cut))
    paired = (with_next(docs, ["text", "spots"]).withColumn("edited", edited)
              .withColumn("edited_spots", signatures(F.col("edited"))))
    return paired.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("spots")).alias("fingerprint"), fingerprint(F.col("edited_spots")).alias("edited_fingerprint"),
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"),
        likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))
