"""How many different partners each member reaches over shared groups, exactly.

Listing all pairs of a group grows with the square of its size. Here only the
pairs of small groups are listed, at most ``listed`` for each membership. The
partners from large groups are bitmaps: one per group and range of partner
numbers, merged for each set of large groups that members have in common. A
listed pair counts unless the two also share a large group, whose bitmap
already has it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantflow.operators.ordering import positions

LISTED_PAIRS = 200
#: Memberships whose partners one task brings together, on average.
TASK_MEMBERSHIPS = 100_000
#: Bits in one bitmap of Spark's bitmap functions.
_RANGE = 32768


def tasks_for(memberships: DataFrame) -> int:
    """So many tasks that each gets the partners of a bounded number of memberships."""
    return max(memberships.sparkSession.sparkContext.defaultParallelism, memberships.count() // TASK_MEMBERSHIPS + 1)


def reached_partners(members: DataFrame, partners: DataFrame, listed: int = LISTED_PAIRS) -> DataFrame:
    """Per ``member``, ``n_partners``: the distinct partners of its groups.

    ``members`` has (member, group) and ``partners`` (partner, group) rows.
    NULLs are ignored, repeated rows count once, and members that reach nobody
    have no row. A member that is also a partner of its own group counts itself.
    """
    ours = members.select("member", "group").where("member is not null and group is not null").distinct()
    theirs = partners.select("partner", "group").where("partner is not null and group is not null").distinct()
    sizes = (ours.select("group", F.lit(1).alias("m"), F.lit(0).alias("p"))
             .unionAll(theirs.select("group", F.lit(0), F.lit(1))).groupBy("group").agg(F.sum("m").alias("m"), F.sum("p").alias("p")))
    met = sizes.where("m > 0 and p > 0").select("group", (F.least("m", "p") > listed).alias("large"))
    ours, theirs = ours.join(met, "group"), theirs.join(met, "group")

    def large_groups(rows: DataFrame, who: str, name: str) -> DataFrame:
        return rows.where("large").groupBy(who).agg(F.sort_array(F.collect_set("group")).alias(name))

    our_groups, their_groups = large_groups(ours, "member", "shared"), large_groups(theirs, "partner", "theirs")
    numbered = positions(their_groups.select("partner"), [], [F.asc("partner")], "number")
    bitmaps = (theirs.where("large").join(numbered, "partner")
               .groupBy("group", F.floor(F.col("number") / _RANGE).alias("range"))
               .agg(F.bitmap_construct_agg(F.col("number") % _RANGE).alias("bits")))
    sets = our_groups.select("shared").distinct()
    merged = (sets.select("shared", F.explode("shared").alias("group")).join(bitmaps, "group")
              .groupBy("shared", "range").agg(F.bitmap_or_agg("bits").alias("bits"))
              .groupBy("shared").agg(F.sum(F.bitmap_count("bits")).alias("n")))
    over_large = our_groups.join(merged, "shared").select("member", "n")

    # Hardly any pair repeats within a task, so looking for repeats before the pairs are dealt would only fill its memory.
    pairs = (ours.where("not large").select("member", "group").join(theirs.where("not large").select("partner", "group"), "group")
             .select("member", "partner").repartition(tasks_for(members), "member").distinct()
             .join(our_groups, "member", "left").join(their_groups, "partner", "left")
             .where(~F.coalesce(F.arrays_overlap("shared", "theirs"), F.lit(False))))
    over_small = pairs.groupBy("member").agg(F.count(F.lit(1)).alias("n"))
    return over_large.unionAll(over_small).groupBy("member").agg(F.sum("n").alias("n_partners"))
