"""Things reported together: symptom pairs within a report, drug pairs within a patient.

Symptom pairs come from each report's own (small) symptom set; reports are
first grouped by identical symptom sets so every distinct set is expanded once.

Drug pairs come from a join of each patient's distinct drugs with themselves,
counted before the shuffle; patients with very many drugs are spread over tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigilflow.functions.text import symptom_set


def _pairs(arr):
    """All (x, y) with x before y in a sorted array, as structs a, b."""
    return F.flatten(F.transform(
        arr, lambda x, i: F.transform(F.slice(arr, i + 2, F.size(arr)),
                                      lambda y: F.struct(x.alias("a"), y.alias("b")))))


def symptom_cooccurrence(events: DataFrame) -> DataFrame:
    """Per unordered pair of distinct symptoms reported together: reports holding both and each."""
    sets = (events.select(F.array_sort(symptom_set(F.col("symptoms"))).alias("s"))
            .groupBy("s").agg(F.count(F.lit(1)).alias("n")))
    singles = (sets.select(F.explode("s").alias("term"), "n").groupBy("term")
               .agg(F.sum("n").cast("bigint").alias("term_events")))
    pairs = (sets.where(F.size("s") >= 2).select(F.explode(_pairs(F.col("s"))).alias("p"), "n")
             .groupBy(F.col("p.a").alias("term_a"), F.col("p.b").alias("term_b"))
             .agg(F.sum("n").cast("bigint").alias("events")))
    ta = singles.select(F.col("term").alias("term_a"), F.col("term_events").alias("term_a_events"))
    tb = singles.select(F.col("term").alias("term_b"), F.col("term_events").alias("term_b_events"))
    return pairs.join(ta, "term_a").join(tb, "term_b").select(
        "term_a", "term_b", "events", "term_a_events", "term_b_events")


#: Reports whose drug pairs one task makes and counts.
REPORTS_PER_TASK = 200_000


def polypharmacy_pairs(events: DataFrame, min_patients: int = 3, drugs_at_once: int = 256) -> DataFrame:
    """Drug pairs reported for at least ``min_patients`` common patients, with those of them that had
    a fatal report for either drug.

    Drugs with fewer patients cannot be in such a pair and go first. A patient
    with more than about ``drugs_at_once`` drugs is cut into chunks of them, and
    chunks are paired with chunks, each two under a join key of their own. The
    number of tasks follows that of the reports, which are counted first, so that
    the pairs of one task fit into its memory.
    """
    tasks = events.count() // REPORTS_PER_TASK + 1
    keys = ["patient_id", "x", "y"]
    rows = events.where(F.col("patient_id").isNotNull() & F.col("drug_id").isNotNull())
    taken = rows.groupBy("patient_id", "drug_id").agg(
        F.max(F.coalesce(F.col("outcome") == "death", F.lit(False))).alias("fatal"))
    common = taken.groupBy("drug_id").agg(F.count("*").alias("n")).where(F.col("n") >= min_patients).select("drug_id")
    taken = taken.join(common, "drug_id")
    chunks = taken.groupBy("patient_id").agg(F.count("*").alias("n")).where("n > 1").select(
        "patient_id", F.ceil(F.col("n") / drugs_at_once).cast("int").alias("chunks"))
    chunked = (taken.join(chunks, "patient_id")
               .withColumn("chunk", F.pmod(F.xxhash64("drug_id"), F.col("chunks")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))))
    one = chunked.select("patient_id", F.col("chunk").alias("x"), F.col("other").alias("y"),
                         F.col("drug_id").alias("drug_a"), F.col("fatal").alias("fatal_a")).repartition(tasks, *keys)
    two = chunked.select("patient_id", F.col("other").alias("x"), F.col("chunk").alias("y"),
                         F.col("drug_id").alias("drug_b"), F.col("fatal").alias("fatal_b")).repartition(tasks, *keys)
    return (one.join(two, keys).where("drug_a < drug_b").groupBy("drug_a", "drug_b")
            .agg(F.count("*").alias("patients"), F.count_if(F.col("fatal_a") | F.col("fatal_b")).alias("death_patients"))
            .where(F.col("patients") >= min_patients))
