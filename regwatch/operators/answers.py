"""How often generated queries give the right answer, judged by their result rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of right answers from which generated queries may be released.
ACCURACY_GATE = 0.90
GENERATED, REFERENCE = "generated", "reference"


def judge_answers(runs: DataFrame, result_rows: DataFrame, gate: float = ACCURACY_GATE) -> DataFrame:
    """Compare each run's generated rows with its reference rows as sets.

    ``runs`` has run_id, question, model and error; ``result_rows`` has run_id,
    side and cells. Order and repetition of rows do not count, the order of
    cells does, and a NULL cell equals only a NULL cell. A run that failed is
    wrong, even where the reference returned nothing; a run that returned
    nothing is right if the reference did too. Rows of runs that were never
    logged are left out.

    One row per run (``scope`` run), per model (``model``) and in total
    (``all``), with the share of right answers held against the gate.
    """
    # Distinct rows first: a run with very many rows spreads over many tasks.
    distinct = result_rows.groupBy("run_id", "cells").agg(
        F.bool_or(F.col("side") == GENERATED).alias("got"), F.bool_or(F.col("side") == REFERENCE).alias("wanted"))
    got, wanted = F.col("got"), F.col("wanted")
    counts = distinct.groupBy("run_id").agg(
        F.count_if(got).alias("generated_rows"), F.count_if(wanted).alias("reference_rows"),
        F.count_if(got & ~wanted).alias("extra_rows"), F.count_if(wanted & ~got).alias("missing_rows"))
    measures = ["generated_rows", "reference_rows", "extra_rows", "missing_rows"]
    judged = (runs.dropDuplicates(["run_id"]).join(counts, "run_id", "left").fillna(0, measures)
              .select("run_id", "question", "model", "error", *measures)
              .withColumn("right", F.col("error").isNull() & (F.col("extra_rows") == 0) & (F.col("missing_rows") == 0)))
    totals = [F.count(F.lit(1)).alias("runs"), F.count_if("right").alias("right_runs"),
              *[F.sum(c).alias(c) for c in measures]]
    of_models = judged.groupBy("model").agg(*totals).withColumn("scope", F.lit("model"))
    of_all = judged.agg(*totals).withColumn("scope", F.lit("all"))
    one = judged.withColumns({"scope": F.lit("run"), "runs": F.lit(1).cast("long"), "right_runs": F.col("right").cast("long")})
    every = one.unionByName(of_models, allowMissingColumns=True).unionByName(of_all, allowMissingColumns=True)
    accuracy = F.try_divide(F.col("right_runs").cast("double"), F.col("runs").cast("double"))
    return every.select("scope", "model", "run_id", "question", "error", *measures, "runs", "right_runs",
                        accuracy.alias("accuracy"), F.coalesce(accuracy >= gate, F.lit(False)).alias("passes"))
