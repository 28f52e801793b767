"""How near a company stands to insolvencies, through any chain of shared officers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regwatch.operators.network import INSOLVENT_STATUSES
from regwatch.sources.store import Warehouse

#: Share of a company's risk that comes from its officers' companies, and the largest change that no longer counts.
PASSED_ON, SETTLED = 0.5, 0.001


def insolvency_exposure(appointments: DataFrame, warehouse: Warehouse, passed_on: float = PASSED_ON,
                        settled: float = SETTLED) -> DataFrame:
    """(company_number, insolvent, exposure) of each company in the officers' histories, exposure from 0 to 1.

    An officer's risk is the mean of their companies' risks. A company's risk is
    ``passed_on`` times the mean of its officers' risks, and the rest is 1 if it
    is insolvent itself, else 0. Resigned officers count, as in their own record.
    Someone at thousands of companies passes on little of any one failure.

    The solution is a sum of waves: each carries the one before it a step
    further through the officers, and loses strength by ``passed_on``. So the
    number of steps has a bound whatever the size of the network, and a step
    touches only companies that a wave has reached.
    """
    insolvent = F.coalesce(F.col("linked_company_status").isin(*INSOLVENT_STATUSES), F.lit(False))
    links = (appointments.where("officer_id is not null and linked_company_number is not null")
             .groupBy("officer_id", F.col("linked_company_number").alias("company_number"))
             .agg(F.bool_or(insolvent).alias("insolvent")))
    links = warehouse.write("officer_links", links)
    companies = warehouse.write("linked_companies", links.groupBy("company_number").agg(
        F.bool_or("insolvent").alias("insolvent"), F.count(F.lit(1)).alias("officers")))
    sizes = links.groupBy("officer_id").agg(F.count(F.lit(1)).alias("companies"))
    links = warehouse.write("weighted_links", links.drop("insolvent").join(sizes, "officer_id")
                            .join(companies.select("company_number", "officers"), "company_number"))
    waves = [companies.where("insolvent").select("company_number", F.lit(1 - passed_on).alias("risk"))]
    # What all later waves add up to is at most this multiple of the last one's peak.
    rest = passed_on / (1 - passed_on)
    while (waves[-1].agg(F.max("risk")).first()[0] or 0) * rest > settled:
        people = (links.join(waves[-1], "company_number").groupBy("officer_id")
                  .agg(F.sum(F.col("risk") / F.col("companies")).alias("risk")))
        waves.append(warehouse.write("waves", links.join(people, "officer_id").groupBy("company_number").agg(
            F.sum(passed_on * F.col("risk") / F.col("officers")).alias("risk"))))
    total = reduce(DataFrame.unionByName, waves).groupBy("company_number").agg(F.sum("risk").alias("risk"))
    return companies.join(total, "company_number", "left").select(
        "company_number", "insolvent", F.round(F.coalesce("risk", F.lit(0.0)), 6).alias("exposure"))
