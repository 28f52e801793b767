"""Groups of companies that the same people run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.operators.network import DISSOLVED_STATUS, INSOLVENT_STATUSES
from regwatch.sources.store import Warehouse

#: An officer at more companies than this is taken for a formation agent or a professional director.
MOST_COMPANIES = 10


def connected(edges: DataFrame, warehouse: Warehouse) -> DataFrame:
    """(node, root) for each node of the undirected ``edges`` (a, b): one root for all nodes that are joined.

    Contraction by random order: in each round every node moves to whichever
    of itself and its neighbours has the least hash, and edges then join the
    places moved to. That removes a constant share of the nodes a round, even
    from a long chain, so the number of rounds grows with the logarithm of the
    longest chain. Rounds only aggregate and join, and each is stored, so a lost
    executor costs no more than one round.
    """
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    left = warehouse.write("edges", both.where("a != b").distinct())
    moves: list[DataFrame] = []
    while not left.isEmpty():
        def order(node: str) -> F.Column:
            return F.struct(F.xxhash64(F.lit(len(moves)), node).alias("order"), F.col(node).alias("node"))

        nearest = left.groupBy("a").agg(F.min(order("b")).alias("near"))
        moved = warehouse.write("moves", nearest.select(
            F.col("a").alias("node"), F.least("near", order("a")).node.alias("root")))
        moves.append(moved)
        ends = [moved.select(F.col("node").alias(end), F.col("root").alias(f"new_{end}")) for end in ("a", "b")]
        left = warehouse.write("edges", left.join(ends[0], "a").join(ends[1], "b").where("new_a != new_b")
                               .select(F.col("new_a").alias("a"), F.col("new_b").alias("b")).distinct())
    if not moves:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = moves[0]
    for moved in moves[1:]:
        later = moved.select(F.col("node").alias("root"), F.col("root").alias("next"))
        found = found.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    return found


def company_groups(appointments: DataFrame, directors: DataFrame, warehouse: Warehouse,
                   most_companies: int = MOST_COMPANIES) -> DataFrame:
    """Companies run by the same people, directly or through a chain of companies.

    Only current appointments join companies. Dissolved companies are left out,
    and so are officers linked to more than ``most_companies``, who would join
    strangers. One row per company in a group of two or more, with the group's
    least company number, its size and its number of insolvent companies.
    """
    linked = appointments.where(F.col("linked_company_number").isNotNull())
    status = F.col("linked_company_status")
    states = linked.groupBy(F.col("linked_company_number").alias("company_number")).agg(
        F.bool_or(F.coalesce(status == DISSOLVED_STATUS, F.lit(False))).alias("dissolved"),
        F.bool_or(F.coalesce(status.isin(*INSOLVENT_STATUSES), F.lit(False))).alias("insolvent"))
    standing = states.where("not dissolved").select("company_number", "insolvent")
    people = directors.where(F.col("total_companies") <= most_companies).select("officer_id")
    links = (linked.where(F.col("resigned_on").isNull())
             .select("officer_id", F.col("linked_company_number").alias("company_number")).distinct()
             .join(people, "officer_id", "left_semi").join(standing, "company_number", "left_semi"))
    # Each officer's companies hang on one of them, so no pairs are listed.
    first = links.groupBy("officer_id").agg(F.min("company_number").alias("a"))
    members = connected(links.join(first, "officer_id").select("a", F.col("company_number").alias("b")), warehouse)
    members = members.withColumnRenamed("node", "company_number").join(standing, "company_number")
    groups = members.groupBy("root").agg(
        F.min("company_number").alias("group_id"), F.count(F.lit(1)).alias("group_companies"),
        F.count_if("insolvent").alias("insolvent_companies"))
    return members.select("company_number", "root").join(groups, "root").drop("root")
