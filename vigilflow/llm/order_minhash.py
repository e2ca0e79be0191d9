"""Document fingerprints that notice reordering: order MinHash, in native expressions.

A text's k-mers are its runs of ``K`` words, each numbered by how often it has
occurred before, so that repeats count. Hashed once, they lie on a ring. Each of
``COMPONENTS`` components starts at a point of its own, takes the first two k-mers from
there on, which are the smallest in the order that begins at that point, puts them
back into text order and hashes them as a tuple. Two texts agree in a component only
if they share its k-mers *and* have them in the same order, so the share of equal
components falls with the edit distance, not just with the words in common. Every
component of a text with two k-mers or more depends on their order. In short texts
neighbouring components take the same k-mers.

All of this happens inside one row: nothing is exploded, sorted between rows or
shuffled. A text of fewer than ``K`` words is one k-mer; null, empty and blank texts
have none, and an all-empty fingerprint. Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigilflow.llm.frames import free_name

K = 2
COMPONENTS = 64
#: Low bits of a k-mer that hold its place, enough for the longest string; its hash fills those above.
PLACE_BITS = 31
#: High bits of a hash that tell the components' starting points apart.
START_BITS = COMPONENTS.bit_length() - 1
#: Hexadecimal digits per component; ``EMPTY`` stands for a component without k-mers.
DIGITS = 4
EMPTY = "-" * DIGITS
#: Tasks per shuffle partition: a text takes several times its space while it is fingerprinted.
TASKS_PER_PARTITION = 4
#: Ranges of ids per task, so that tasks come out even, and at most so many in all.
RANGES_PER_TASK, MOST_RANGES = 4, 16_384


def _placed(hashed: Column, place: Column) -> Column:
    return hashed.bitwiseAND(F.lit(-2**PLACE_BITS)).bitwiseOR(place.cast("long"))


def _hash(kmer: Column) -> Column:
    return F.shiftright(kmer, PLACE_BITS)


def _place(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit(2**PLACE_BITS - 1))


def _earlier(kmers: Column, kmer: Column, at: Column) -> Column:
    """How many k-mers just before place ``at`` of the sorted ``kmers`` have the same hash, found in halving steps."""
    same = lambda back: F.coalesce(_hash(F.get(kmers, at - back)) == _hash(kmer), F.lit(False))
    steps = F.array(*[F.lit(2**power) for power in range(PLACE_BITS - 2, -1, -1)])
    search = F.aggregate(steps, F.lit(0), lambda found, step: F.when((found + step <= at) & same(found + step), found + step).otherwise(found))
    return F.when((at > 0) & same(F.lit(1)), search).otherwise(0)


def _digits(one: Column, other: Column) -> Column:
    """The digits of a component: its two k-mers, hashed in text order."""
    in_order = F.when(_place(one) > _place(other), F.xxhash64(_hash(other), _hash(one))).otherwise(F.xxhash64(_hash(one), _hash(other)))
    return F.lower(F.right(F.lpad(F.hex(in_order), 16, "0"), F.lit(DIGITS)))


def with_fingerprint(texts: DataFrame, text_column: str, name: str) -> DataFrame:
    """``texts`` with the fingerprint of a text column in a new column ``name``."""
    column = free_name(texts, "kmers_of_text")
    part = F.col(column)
    words = F.filter(F.split(F.coalesce(F.col(text_column), F.lit("")), r"\s+"), lambda w: w != "")
    runs = F.when(F.size(part) > 0, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(part) - K, F.lit(0))),
        lambda at: _placed(F.xxhash64(*[F.get(part, at + n) for n in range(K)]), at))).otherwise(F.array().cast("array<long>"))
    numbered = F.transform(part, lambda kmer, at: _placed(F.xxhash64(_hash(kmer), _earlier(part, kmer, at)), _place(kmer)))
    start = lambda kmer: F.shiftright(kmer, 64 - START_BITS) + COMPONENTS // 2
    last = F.element_at(part, -1)
    # A k-mer serves the starting points between the one before it and itself; the first serves those after the last.
    digits = lambda at: _digits(F.get(part, at), F.get(part, (at + 1) % F.size(part)))
    served = F.transform(part, lambda kmer, at: F.when(at == 0, F.repeat(digits(at), (start(kmer) + 1).cast("int"))).when(
        start(kmer) > start(F.get(part, at - 1)), F.repeat(digits(at), (start(kmer) - start(F.get(part, at - 1))).cast("int"))))
    whole = F.concat(F.array_join(served, ""), F.repeat(digits(F.lit(0)), (COMPONENTS - 1 - start(last)).cast("int")))
    return (texts.withColumn(column, words).withColumn(column, F.sort_array(runs)).withColumn(column, F.sort_array(numbered))
            .withColumn(name, F.when(F.size(part) > 0, whole).otherwise(EMPTY * COMPONENTS)).drop(column))


def likeness(one: Column, other: Column) -> Column:
    """Share of equal components among those that at least one of two fingerprints fills; 1 if neither fills any."""
    places = F.sequence(F.lit(1), F.lit(COMPONENTS * DIGITS), F.lit(DIGITS))
    part = lambda text, at: F.substring(text, at, F.lit(DIGITS))
    filled = F.filter(places, lambda at: (part(one, at) != EMPTY) | (part(other, at) != EMPTY))
    equal = F.filter(filled, lambda at: part(one, at) == part(other, at))
    return F.when(F.size(filled) == 0, 1.0).otherwise(F.size(equal) / F.size(filled))


def under_splices(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """How fingerprints react when half of a text is replaced by its neighbour's.

    Documents are taken by descending id, the first following the last. Each
    text keeps its first half; the rest is replaced by as many characters from
    the start of the next document. Returns the id, ``n_chars``, ``edited_sha256``,
    both fingerprints, and the likeness of a text's fingerprint to that of its
    edited text (``near_edited``) and of the next document (``near_next``).

    Texts are shuffled once, by ranges of ids; only the neighbour across a
    range's border is fetched apart, one for every range. Rows with equal ids
    follow each other in the order of a hash of their texts; documents without
    an id count as the lowest.
    """
    spark = docs.sparkSession
    tasks = TASKS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranges = min(RANGES_PER_TASK * tasks, MOST_RANGES)
    cuts = docs.select(F.percentile_approx(id_column, [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    cuts = F.array(*map(F.lit, sorted(set(cuts or [])))).cast("array<long>")
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.struct(F.col(id_column).alias("id"), F.xxhash64(text).alias("twin")).alias("key"), text.alias("text"),
                       F.size(F.filter(cuts, lambda cut: cut < F.col(id_column))).alias("range"))

    ends = rows.groupBy("range").agg(F.max("key").alias("highest"))
    below = Window.orderBy("range")  # one row per range
    top = F.last("highest").over(below.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    borders = ends.select(F.col("range").alias("into"), F.coalesce(F.lag("highest").over(below), top).alias("after"))
    across = (rows.join(F.broadcast(borders), F.col("key").eqNullSafe(F.col("after")))
              .select("into", F.col("text").alias("across")).dropDuplicates(["into"]))
    across = with_fingerprint(across, "across", "across_print")

    order = Window.partitionBy("range").orderBy(F.desc("key"))
    following = {name: F.lead(column).over(order) for name, column in (("next", "text"), ("next_print", "fingerprint"))}
    paired = (with_fingerprint(rows.repartition(tasks, "range"), "text", "fingerprint").withColumns(following)
              .join(F.broadcast(across), F.col("next").isNull() & (F.col("range") == F.col("into")), "left"))
    length = F.char_length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), length - half), F.substring(F.coalesce("next", "across"), F.lit(1), half))
    prints = with_fingerprint(paired.withColumn("edited", edited), "edited", "edited_fingerprint")
    return prints.select(
        F.col("key.id").alias(id_column), length.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.coalesce("next_print", "across_print")).alias("near_next"))
