"""Balanced shards that keep linked documents together.

Documents are linked through hubs: all documents of a hub belong together, as copies of one text do. Groups are
placed whole, the largest first, and spread so that the room left stays even. A group is split only when no shard has
room for it, and documents without links fill what is left. Label propagation follows: each hub calls its documents to the shard that most of them are in, and documents change places with others
that want to go the other way, or with unlinked ones, for as long as this brings more linked documents together.
"""

from __future__ import annotations

import json
from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sluice.llm.numbering import numbered

#: The number under which unlinked documents are laid over the room that groups leave.
UNLINKED = -1


def balanced_shards(documents: DataFrame, links: DataFrame, shards: int, folder: str, key: str = "doc_id") -> DataFrame:
    """Each document's ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0): ``key, shard, slot``.

    ``links`` has ``key`` and ``hub``; null hubs and hubs of one document link nothing. Keys are unique and not
    null. Shards differ by one document at most. A hub larger than a shard is split into parts that fit.
    Steps are written under ``folder``, shared by all executors. No rows give no rows.
    """
    spark = documents.sparkSession
    n = documents.count()
    room = max(1, int(0.9 * n / shards))
    sizes = links.where("hub is not null").groupBy("hub").agg(F.count("*").alias("members")).where("members > 1")
    part = F.pmod(F.xxhash64(key), F.ceil(F.col("members") / room))
    links.join(sizes, "hub").select(key, F.xxhash64("hub", part).alias("hub")).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    # Each document goes with the largest of its hubs.
    sizes = links.groupBy("hub").agg(F.count("*").alias("members"))
    homes = links.join(sizes, "hub").groupBy(key).agg(F.max_by("hub", F.struct("members", "hub")).alias("home"), F.count("*").alias("hubs"))
    documents.select(key).join(homes, key, "left").write.parquet(f"{folder}/homes")
    homes = spark.read.parquet(f"{folder}/homes")
    groups = homes.where("home is not null").groupBy("home").agg(F.count("*").alias("members"))
    numbered(groups, ["members"], "home", "rank").write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    counts = {r["members"]: r["count"] for r in groups.groupBy("members").count().collect()}
    whole, cuts = plan(counts, [n // shards + (s < n % shards) for s in range(shards)])

    whole = _table(spark, whole, "size long, first long, end long, shard int, laid int")
    within = (F.col("members") == F.col("size")) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end"))
    groups = groups.join(F.broadcast(whole), within).select("home", "shard", "laid")
    homes.join(groups, "home", "left").write.parquet(f"{folder}/grouped")
    grouped = spark.read.parquet(f"{folder}/grouped")
    rest = numbered(grouped.where("shard is null").select(key, "home", F.coalesce("laid", F.lit(UNLINKED)).alias("laid")), ["laid"], key, "number")
    cuts = _table(spark, cuts, "of int, first long, end long, shard int")
    within = (F.col("laid") == F.col("of")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end"))
    linked = F.col("home").isNotNull().alias("linked")
    placed = grouped.where("shard is not null").select(key, "shard", linked).unionByName(rest.join(F.broadcast(cuts), within).select(key, "shard", linked))
    placed.write.parquet(f"{folder}/round=0")
    placed = spark.read.parquet(f"{folder}/round=0")
    placed = _propagate(placed, links, shards, folder, key)
    return numbered(placed.select(key, "shard"), ["shard"], key, "slot")


def plan(counts: dict[int, int], rooms: list[int]) -> tuple[list[tuple], list[tuple]]:
    """Where groups go, given the number of groups of each size and the room of each shard.

    Returns ranges of groups of one size, ``(size, first, end, shard, None)`` if whole and ``(size, first, end, None,
    laid)`` if split, and ranges of the documents laid over several shards, ``(laid, first, end, shard)``. Each split
    fills a shard, so there are fewer splits than shards.
    """
    rooms, whole, cuts = list(rooms), [], []
    shards = range(len(rooms))

    def lay(laid: int, size: int) -> None:
        at = 0
        for s in sorted(shards, key=lambda s: -rooms[s]):
            if taken := min(rooms[s], size - at):
                cuts.append((laid, at, at + taken, s))
                rooms[s] -= taken
                at += taken

    for size, count in sorted(counts.items(), reverse=True):
        # The lowest level that rooms sink to evenly without taking more groups than there are.
        low, high = 0, max(rooms)
        while low < high:
            level = (low + high) // 2
            if sum(max(0, r - level) // size for r in rooms) <= count:
                high = level
            else:
                low = level + 1
        taken = [max(0, r - low) // size for r in rooms]
        left = count - sum(taken)
        for s in sorted(shards, key=lambda s: taken[s] * size - rooms[s])[:left]:
            taken[s] += rooms[s] - taken[s] * size >= size
        at = 0
        for s in shards:
            if taken[s]:
                whole.append((size, at, at + taken[s], s, None))
                rooms[s] -= taken[s] * size
                at += taken[s]
        for rank in range(at, count):
            laid = len({c[0] for c in cuts})
            whole.append((size, rank, rank + 1, None, laid))
            lay(laid, size)
    lay(UNLINKED, sum(rooms))
    return whole, cuts


def _propagate(placed: DataFrame, links: DataFrame, shards: int, folder: str, key: str) -> DataFrame:
    """Move documents to the shards that their hubs call them to, as long as more linked documents meet."""
    spark = placed.sparkSession
    free = Counter({r["shard"]: r["count"] for r in placed.where("not linked").groupBy("shard").count().collect()})
    best, met, step = placed, -1, 0
    while True:
        votes = links.join(placed, key).groupBy("hub", "shard").count()
        now = votes.agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
        if now <= met:
            return best
        best, met, step = placed, now, step + 1
        # The shard of most members, ties by hash so that hubs with ties spread evenly.
        calls = votes.groupBy("hub").agg(F.max_by("shard", F.struct("count", F.xxhash64("hub", "shard"))).alias("to"))
        wishes = links.join(calls, "hub").groupBy(key, "to").count().groupBy(key).agg(F.max_by("to", F.struct("count", "to")).alias("to"))
        movers = placed.join(wishes, key).where("to != shard").select(key, "shard", "to")
        numbered(movers, ["shard", "to"], key, "number").write.parquet(f"{folder}/movers={step}")
        movers = spark.read.parquet(f"{folder}/movers={step}")

        wanted = Counter({(r["shard"], r["to"]): r["count"] for r in movers.groupBy("shard", "to").count().collect()})
        flows, gain, room = [], Counter(), Counter(free)
        for (a, b), count in wanted.items():
            swapped = min(count, wanted[b, a])
            moved = swapped + min(count - swapped, room[b])
            room[b] -= moved - swapped
            gain[a] -= moved
            gain[b] += moved
            flows.append((a, b, moved))
        if not any(moved for *_, moved in flows):
            return best
        quotas = _table(spark, flows, "a int, b int, quota long")
        movers = movers.join(F.broadcast(quotas), (F.col("shard") == F.col("a")) & (F.col("to") == F.col("b")) & (F.col("number") < F.col("quota")))
        # Unlinked documents in shards that gained, numbered across them, fill the shards that lost.
        given, filled = [], [[s, -gain[s]] for s in range(shards) if gain[s] < 0]
        for s in range(shards):
            at = 0
            while at < gain[s]:
                taken = min(gain[s] - at, filled[-1][1])
                given.append((s, at, at + taken, filled[-1][0]))
                at += taken
                filled[-1][1] -= taken
                if not filled[-1][1]:
                    filled.pop()
            free[s] -= gain[s]
        spare = numbered(placed.where("not linked").select(key, "shard"), ["shard"], key, "number")
        within = (F.col("shard") == F.col("of")) & (F.col("number") >= F.col("first")) & (F.col("number") < F.col("end"))
        spare = spare.join(F.broadcast(_table(spark, given, "of int, first long, end long, to int")), within)
        moves = movers.select(key, "to").unionByName(spare.select(key, "to"))
        placed.join(moves, key, "left").select(key, F.coalesce("to", "shard").alias("shard"), "linked").write.parquet(f"{folder}/round={step}")
        placed = spark.read.parquet(f"{folder}/round={step}")


def _table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table of whole numbers."""
    names = [field.split()[0] for field in schema.split(", ")]
    text = json.dumps([dict(zip(names, row, strict=True)) for row in rows])
    fields = ", ".join(field.replace(" ", ": ") for field in schema.split(", "))
    return spark.range(1).select(F.inline(F.from_json(F.lit(text), f"array<struct<{fields}>>")))
