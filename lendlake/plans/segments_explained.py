"""Whether a segment stands out by itself, or because of the applications it gets."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.plans import gold
from lendlake.plans.applications import score_band


def _cells(metric: str, rows: DataFrame, units: Column, total: Column) -> DataFrame:
    """Units and the sum of their values per combination of all segment columns."""
    labels = [label.alias(name) for name, label in gold.segment_dimensions().items()]
    return rows.groupBy(*labels, score_band().alias("score_band")).agg(F.sum(units).alias("units"), F.sum(total).alias("total")).select(
        F.lit(metric).alias("metric"), "*")


def segment_gap_explained(applications: DataFrame, disbursements: DataFrame, installments: DataFrame,
                          cutoff: dt.date | str = gold.DEFAULT_CUTOFF) -> DataFrame:
    """Each segment's mean of the three metrics beside the mean that its peers would lead one to expect.

    A unit's peers are all units with the same credit-score band and the same values in
    the other two segment columns.  Where ``expected`` is close to ``observed`` but far from
    ``overall``, the segment's mix explains it.  Joins and windows work on sums per
    combination, never on single applications.
    """
    pairs = gold.disbursement_pairs(applications, disbursements, ["credit_score"]).where("days is not null")
    due = gold.delinquent_loans_joined(applications, disbursements, installments, cutoff, ["credit_score"])
    one = F.lit(1)
    cells = reduce(DataFrame.unionByName, [
        _cells("approval_rate", applications, one, gold.is_approved().cast("int")),
        _cells("time_to_disbursement", pairs, one, F.col("days")),
        _cells("delinquency_rate", due, F.col("due_n"), F.col("delinquent_n")),
    ])
    mean = lambda *keys: F.sum("total").over(Window.partitionBy("metric", *keys)) / F.sum("units").over(Window.partitionBy("metric", *keys))
    dimensions = list(gold.segment_dimensions())
    cells = cells.withColumn("overall", mean())
    for name in dimensions:
        cells = cells.withColumn(f"peers_of_{name}", mean("score_band", *(d for d in dimensions if d != name)))
    segments = F.explode(F.array(*[
        F.struct(F.lit(name).alias("segment_type"), F.col(name).alias("segment_value"), F.col(f"peers_of_{name}").alias("peers")) for name in dimensions]))
    per_segment = cells.select("metric", "units", "total", "overall", segments.alias("s")).groupBy("metric", "s.segment_type", "s.segment_value")
    return per_segment.agg(
        F.sum("units").alias("units"), (F.sum("total") / F.sum("units")).alias("observed"),
        (F.sum(F.col("s.peers") * F.col("units")) / F.sum("units")).alias("expected"), F.first("overall").alias("overall"))
