"""Successors of insolvent companies: near-equal names and shared officers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regwatch.operators.network import INSOLVENT_STATUSES
from regwatch.operators.silver import bulk_lines

#: Legal forms that end a name and say nothing about it.
LEGAL_FORMS = ("limited", "ltd", "plc", "llp", "cyfyngedig")
PIECE = 3
LEAST_SIMILARITY = 0.5


def compared_name(name: Column) -> Column:
    """A name in lower case, of letters, digits and single spaces, without its legal form."""
    words = F.btrim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{Nd}]+", " "))
    return F.btrim(F.regexp_replace(words, rf"(?:(?:^| )(?:{'|'.join(LEGAL_FORMS)}))+$", ""))


def pieces(name: Column) -> Column:
    """The distinct substrings of three characters; a shorter name is one piece."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - PIECE + 1, F.lit(1)))
    return F.array_distinct(F.transform(starts, lambda at: F.substring(name, at, F.lit(PIECE))))


def company_names(register: DataFrame) -> DataFrame:
    """(company_number, name): every current and previous name on a company's bulk lines, as compared."""
    names = F.array(compared_name(F.col("companyname")), compared_name(F.col("previousname_1_companyname")))
    return (bulk_lines(register).where(F.col("companynumber").isNotNull())
            .select(F.col("companynumber").alias("company_number"), F.explode(names).alias("name"))
            .where("name != ''").distinct())


def searched_pieces(names: DataFrame, least: float) -> DataFrame:
    """(name, piece): the pieces by which similar names find each other.

    Two sets with a similarity of ``least`` or more share one of the first
    n - ceil(least * n) + 1 of their n elements, whatever order both follow.
    The rarest pieces come first, so few unlike names meet.
    """
    each = names.select("name").distinct().select("name", F.explode(pieces(F.col("name"))).alias("piece"))
    known = each.groupBy("piece").agg(F.count(F.lit(1)).alias("names"))
    ordered = each.join(known, "piece").groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct("names", "piece"))).alias("all"))
    n = F.size("all")
    first = F.slice("all", F.lit(1), (n - F.ceil(n * F.lit(least)) + 1).cast("int"))
    return ordered.select("name", F.explode(first.piece).alias("piece"))


def successors(appointments: DataFrame, companies: DataFrame, names: DataFrame,
               least: float = LEAST_SIMILARITY) -> DataFrame:
    """Younger companies that share an officer and nearly a name with an insolvent one.

    ``companies`` has company_number and incorporation_date, ``names`` is
    ``company_names``. Names are compared only under a common officer and a
    common searched piece, which loses no pair; each shared officer finds the
    pair again and so lists itself. Two companies may match by several names;
    the greatest similarity counts.
    """
    status = F.coalesce(F.col("linked_company_status").isin(*INSOLVENT_STATUSES), F.lit(False))
    links = (appointments.where(F.col("linked_company_number").isNotNull())
             .groupBy("officer_id", F.col("linked_company_number").alias("company_number")).agg(F.bool_or(status).alias("seen")))
    insolvent = links.groupBy("company_number").agg(F.bool_or("seen").alias("insolvent"))
    dated = companies.where(F.col("incorporation_date").isNotNull()).select(
        "company_number", F.col("incorporation_date").alias("born"))
    known = insolvent.join(dated, "company_number").join(names, "company_number")
    found = (links.select("officer_id", "company_number").join(known, "company_number")
             .join(searched_pieces(known, least), "name"))
    old = found.where("insolvent").select(
        "officer_id", "piece", F.col("company_number").alias("insolvent_company"), F.col("name").alias("old_name"),
        F.col("born").alias("old_born"))
    new = found.select("officer_id", "piece", F.col("company_number").alias("successor_company"), "name", "born")
    shared = F.size(F.array_intersect(pieces(F.col("old_name")), pieces(F.col("name"))))
    either = F.size(F.array_union(pieces(F.col("old_name")), pieces(F.col("name"))))
    return (old.join(new, ["officer_id", "piece"]).where("born > old_born")
            .select("insolvent_company", "successor_company", "officer_id", (shared / either).alias("similarity"))
            .where(F.col("similarity") >= least)
            .groupBy("insolvent_company", "successor_company")
            .agg(F.max("similarity").alias("similarity"), F.array_sort(F.collect_set("officer_id")).alias("officer_ids")))
