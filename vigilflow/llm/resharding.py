"""Move documents between shards so that all fill up evenly and as few bytes as possible move.

The sizes of the present shards and the capacities of the new ones make a flow
network: bytes that stay cost nothing, bytes that move cost one each. Its
minimum-cost flow says how much goes from each old shard to each new one.
``place`` carries this out: each old shard is a line of documents, cut where one
transfer ends and the next begins. ``rewrite`` then writes the shards whose
content changes and leaves the others where they are.

The size of a document is its text's UTF-8 bytes plus one, so null and empty
texts have size one. New shards differ from their capacity by no more than the
documents that lie on a cut. Equal texts are placed each on its own: keeping a
large group of copies together would fill one shard with it.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Runs of documents per old shard; each is summed and numbered by itself.
RUNS = 256


def cheapest_transfers(held: dict[int, int], capacity: dict[int, int]) -> dict[int, list[tuple[int, int]]]:
    """For each old shard, ``(new shard, bytes)`` of a minimum-cost flow; what stays comes first.

    Flow is sent along cheapest paths, one after the other; a path may take back
    earlier flow. The totals of both sides must be equal.
    """
    left, room = dict(held), dict(capacity)
    flow: dict[tuple[int, int], int] = defaultdict(int)
    while any(left.values()):
        # Cheapest known way to each new shard, as (cost, path); old shards are reached against the flow.
        ways = {("old", i): (0, [("old", i)]) for i, size in left.items() if size}
        queue = list(ways)
        while queue:
            side, here = queue.pop(0)
            cost, path = ways[side, here]
            if side == "old":
                steps = [(("new", j), int(here != j)) for j in capacity]
            else:
                steps = [(("old", i), -int(i != here)) for i in held if flow[i, here]]
            for there, price in steps:
                if there not in ways or cost + price < ways[there][0]:
                    ways[there] = (cost + price, [*path, there])
                    queue.append(there)
        _, path = min((ways["new", j] for j, size in room.items() if size), key=lambda way: (way[0], len(way[1])))
        hops = list(zip(path, path[1:], strict=False))
        amount = min([left[path[0][1]], room[path[-1][1]], *(flow[b[1], a[1]] for a, b in hops if a[0] == "new")])
        for (side, a), (_, b) in hops:
            if side == "old":
                flow[a, b] += amount
            else:
                flow[b, a] -= amount
        left[path[0][1]] -= amount
        room[path[-1][1]] -= amount
    return {i: sorted(((j, flow[i, j]) for j in capacity if flow[i, j]), key=lambda t: (t[0] != i, t[0])) for i in held}


def place(docs: DataFrame, shards: int, id_column: str = "doc_id", text_column: str = "text",
          shard_column: str = "old_shard") -> tuple[DataFrame, set[int]]:
    """``docs`` with ``size``, new ``shard`` and number in their run, and the new shards whose content changes.

    ``shard_column`` holds the present shard, 0 or more; null counts as 0.
    """
    spark = docs.sparkSession
    rows = (docs.withColumn("size", F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long") + 1)
            .withColumn(shard_column, F.coalesce(F.col(shard_column), F.lit(0)).cast("int"))
            .withColumn("run", F.pmod(F.xxhash64(id_column, F.crc32(F.col(text_column).cast("binary"))), F.lit(RUNS)).cast("int")))

    # One row per run: their number does not depend on that of the documents.
    runs = rows.groupBy(shard_column, "run").agg(F.sum("size")).orderBy(shard_column, "run").collect()
    held, before = defaultdict(int), []
    for shard, run, size in runs:
        before.append((shard, run, held[shard]))
        held[shard] += size
    total = sum(held.values())
    capacity = {j: total * (j + 1) // shards - total * j // shards for j in range(shards)}
    cuts, changed = [], set(capacity) - set(held)
    for shard, transfers in cheapest_transfers(dict(held), capacity).items():
        at = 0
        for new, size in transfers:
            cuts.append((shard, at, at + size, new))
            at += size
            changed |= {shard, new} & set(capacity) if new != shard else set()
    offsets = spark.createDataFrame(before, f"{shard_column} int, run int, offset long")
    lines = (spark.createDataFrame(cuts, f"{shard_column} int, low long, high long, new int").groupBy(shard_column)
             .agg(F.array_sort(F.collect_list(F.struct("low", "high", "new"))).alias("cuts")))

    in_run = Window.partitionBy(shard_column, "run").orderBy(id_column, F.xxhash64(text_column))
    start = F.col("offset") + F.sum("size").over(in_run.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    placed = (rows.join(F.broadcast(offsets), [shard_column, "run"]).join(F.broadcast(lines), shard_column)
              .withColumn("start", start)
              .withColumn("shard", F.filter("cuts", lambda c: (c["low"] <= F.col("start")) & (F.col("start") < c["high"]))[0]["new"])
              .drop("offset", "cuts", "start"))
    placed = placed.withColumn("slot", F.row_number().over(
        Window.partitionBy(shard_column, "run", "shard").orderBy(id_column, F.xxhash64(text_column))) - 1)
    return placed, changed


def rewrite(placed: DataFrame, changed: set[int], shards: int, path: str, shard_column: str = "old_shard") -> DataFrame:
    """Write the changed shards, a folder each, and give all documents with their final ``slot``, gapless from 0.

    Each run of documents is numbered by itself first; counts per run, of which
    there are few, then shift these numbers.
    """
    moved = F.col("shard").isin(*changed)
    placed.filter(moved).write.partitionBy("shard").parquet(path)
    now = placed.sparkSession.read.schema(placed.schema).parquet(path)
    if len(changed) < shards:
        now = now.unionByName(placed.filter(~moved))
    sizes = now.groupBy("shard", shard_column, "run").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy(shard_column, "run").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.select("shard", shard_column, "run", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("shift"))
    return (now.join(F.broadcast(shifts), ["shard", shard_column, "run"])
            .withColumn("slot", (F.col("slot") + F.col("shift")).cast("int")).drop("shift", "run"))
