"""Document fingerprints from closed syncmers, in DataFrame functions only.

A closed syncmer is a run of K words whose smallest word (by hash) is its
first or its last. Whether a run is chosen depends on its own words alone, so
a passage has the same anchors wherever it stands, and an edit changes no
anchors but those it touches. A fingerprint holds all anchors of a text with
their positions. Two texts share a passage where anchors that they have in
common lie equally far apart in both.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockwise.sources.tables import stage

#: Words in a run.
K = 4
#: Words stand between white space; long ones are cut into parts. In scripts written without spaces, each character is one.
_UNSPACED = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar"))
WORD = rf"[{_UNSPACED}]|[^\s{_UNSPACED}]{{1,16}}"
_LOW = (1 << 31) - 1


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def anchors(text: Column) -> Column:
    """All anchors in the order of the text, each as one number: a 31-bit hash above the 32-bit number of its first word.

    Every run of K words of the whole text is considered. In a text of fewer
    words each word is an anchor; a text without words, or NULL, has none.
    """
    words = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w))

    def code(i: Column, *run: Column) -> Column:
        return F.shiftleft(F.xxhash64(*run).bitwiseAND(F.lit(_LOW)), 32).bitwiseOR(i.cast("long"))

    def found(h: Column) -> Column:
        def chosen(i: Column) -> Column:
            run = [F.get(h, i + j) for j in range(K)]
            return F.when(F.least(run[0], run[-1]) <= F.least(*run[1:-1]), code(i, *run))

        runs = F.transform(F.sequence(F.lit(0), F.size(h) - K), chosen)
        return F.when(F.size(h) >= K, F.array_compact(runs)).otherwise(F.transform(h, lambda w, i: code(i, w)))

    return _bound(words, found)


def as_text(found: Column) -> Column:
    """The anchors' hashes as a string, eight hexadecimal digits for each in the order of the text."""
    return F.lower(F.array_join(F.transform(found, lambda x: F.lpad(F.hex(F.shiftright(x, 32)), 8, "0")), ""))


def positions(found: Column) -> Column:
    """The number of each anchor's first word."""
    return F.transform(found, lambda x: x.bitwiseAND(F.lit(_LOW)).cast("int"))


def likeness(one: Column, other: Column) -> Column:
    """Share of the distinct anchors of two texts that lie in common passages (0 to 1).

    An anchor of both texts counts if another one is displaced as far between
    them. Texts with the same anchors, or without any, have likeness 1.
    """
    # Sorted, all places of a hash in the first text are followed by those in the other; the first places meet.
    first = F.transform(one, lambda x: x.bitwiseXOR(F.lit(_LOW)))
    second = F.transform(other, lambda x: x.bitwiseOR(F.lit(_LOW + 1)))

    def compare(merged: Column) -> Column:
        def displaced(x: Column, i: Column) -> Column:
            before = F.get(merged, i - 1)
            meet = F.shiftright(x.bitwiseXOR(before), 31) == 1
            return F.when(meet, x.bitwiseAND(F.lit(_LOW)) - before.bitwiseXOR(F.lit(_LOW)).bitwiseAND(F.lit(_LOW)))

        distinct = F.size(F.array_distinct(F.transform(merged, lambda x: F.shiftright(x, 32))))

        def share(common: Column) -> Column:
            together = F.filter(common, lambda x, i: F.coalesce(F.get(common, i - 1) == x, F.lit(False)) | F.coalesce(F.get(common, i + 1) == x, F.lit(False)))
            return F.when(F.size(common) == distinct, F.lit(1.0)).otherwise(2 * F.size(together) / (distinct + F.size(common)))

        return _bound(F.sort_array(F.array_compact(F.transform(merged, displaced))), share)

    return _bound(F.sort_array(F.concat(first, second)), compare)


def neighbours(docs: DataFrame) -> DataFrame:
    """(doc_id, n_chars, next_id): the next document by descending doc_id; the largest id follows the smallest.

    Ids are cut into ranges; only one row for each range is ordered as a whole.
    """
    ids = stage(
        docs.groupBy("doc_id")
        .agg(F.min(F.length(F.coalesce("text", F.lit("")))).cast("long").alias("n_chars"))
        .repartitionByRange("doc_id")
        .withColumn("part", F.spark_partition_id()),
        "ids",
    )
    ranges = ids.groupBy("part").agg(F.max("doc_id").alias("largest"))
    lower = F.lag("largest").over(Window.orderBy("part"))
    ends = ranges.select("part", F.coalesce(lower, F.max("largest").over(Window.partitionBy(F.lit(0)))).alias("below"))
    following = F.lead("doc_id").over(Window.partitionBy("part").orderBy(F.desc("doc_id")))
    return (
        ids.withColumn("following", following)
        .join(F.broadcast(ends), "part")
        .select("doc_id", "n_chars", F.coalesce("following", "below").alias("next_id"))
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """How fingerprints hold when the last third of every text is replaced by the start of the next document.

    docs: doc_id long, text string; a NULL text counts as empty. Of rows with
    the same doc_id, the one with the shortest text counts (ties: the first in
    code-point order). Only the replacing passages and anchors travel between
    documents, not whole texts. Returns doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, the likeness to the edited text
    (near_edited) and to the next document (near_next), and the positions of the
    anchors in both texts. An empty table gives an empty result.
    """
    order = stage(neighbours(docs), "neighbours")
    wanted = order.select(F.col("next_id").alias("doc_id"), F.col("doc_id").alias("for_id"), F.expr("n_chars div 3").alias("size"))
    text = F.coalesce("text", F.lit(""))
    texts = docs.groupBy("doc_id").agg(F.min(F.struct(F.length(text), text.alias("text"))).alias("row")).select("doc_id", "row.text")
    passages = texts.join(wanted, "doc_id").select(
        F.col("for_id").alias("doc_id"), F.expr("left(text, int(size))").alias("passage"), anchors(F.col("text")).alias("following")
    )
    edited = F.concat(F.expr("left(text, int(n_chars - n_chars div 3))"), F.col("passage"))
    prints = (
        texts.join(order, "doc_id")
        .join(passages, "doc_id")
        .select("doc_id", "n_chars", "text", edited.alias("edited"), "following")
        .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), anchors(F.col("text")).alias("own"), anchors(F.col("edited")).alias("changed"), "following")
    )
    return prints.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        as_text(F.col("own")).alias("fingerprint"),
        as_text(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"),
        positions(F.col("own")).alias("positions"),
        positions(F.col("changed")).alias("edited_positions"),
    )
