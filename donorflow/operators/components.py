"""Connected components over groups: members of one group belong together, directly or by chains.

Every member carries a label, the smallest member known to be connected with
it. A round

1. gives each group the smallest label of its members,
2. offers that label to each member and to the member its old label names, so
   that whole trees are hooked together, not single members, and
3. replaces each label by its label's label, which halves the way to the root.

The rounds needed grow with the logarithm of the longest chain. Groups are never
expanded into pairs of members, so a group with very many members costs one
aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorflow.session import checkpointed


def connected_components(memberships: DataFrame) -> DataFrame:
    """(member, component) for the members of all groups with two or more members.

    memberships: (group, member) without nulls. component is the smallest
    member that can be reached. Members that share no group with another one
    are not returned. Runs until no label changes.
    """
    pairs = memberships.select("group", "member").distinct()
    shared = pairs.groupBy("group").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    links = checkpointed(pairs.join(shared, "group", "left_semi"))
    labels = checkpointed(links.groupBy("member").agg(F.min("member").alias("label")))
    while True:
        labelled = links.join(labels, "member")
        smallest = labelled.groupBy("group").agg(F.min("label").alias("offer"))
        offers = labelled.join(smallest, "group").where("offer < label").select("member", "label", "offer")
        hooked = (
            offers.select(F.explode(F.array("member", "label")).alias("member"), "offer")
            .groupBy("member")
            .agg(F.min("offer").alias("offer"))
        )
        stepped = labels.join(hooked, "member", "left").select(
            "member", F.col("label").alias("old"), F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        roots = stepped.select(F.col("member").alias("label"), F.col("label").alias("root"))
        jumped = checkpointed(
            stepped.join(roots, "label").select("member", "old", F.col("root").alias("label"))
        )
        labels = jumped.select("member", "label")
        if jumped.where("label <> old").isEmpty():
            return labels.select("member", F.col("label").alias("component"))
