"""Segmented aggregates: one total plus one-dimension breakdowns, in long format.

Measures are per-row numeric columns that are summed.  The input is first
aggregated to the cell grain (all dimensions together), which Spark does
partially before its shuffle; the grouping-sets expansion then runs over those
few cells rather than over every row.  A segment is labelled with
``grouping_id`` so a null category stays its own segment instead of looking
like a subtotal.  The total row always exists: on empty input the counts are 0
and every other measure is null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _seed_row(df: DataFrame, type_col: str, value_col: str, total_label: str,
              measures: Sequence[str], counts: set[str], types: Mapping[str, str]) -> DataFrame:
    spark = df.sparkSession
    cols = [F.lit("total").alias(type_col), F.lit(total_label).alias(value_col)]
    for m in measures:
        v = F.lit(0) if m in counts else F.lit(None)
        cols.append(v.cast(types[m]).alias(m))
    return spark.range(1).select(*cols)


def segmented_sums(
    df: DataFrame,
    dimensions: Mapping[str, Column],
    measures: Mapping[str, Column],
    counts: Sequence[str] = (),
    type_col: str = "segment_type",
    value_col: str = "segment_value",
    total_label: str = "ALL",
) -> DataFrame:
    """Sum ``measures`` in total and per dimension.

    ``dimensions`` maps a segment type to a string column labelling the row;
    ``measures`` maps an output name to a numeric column; ``counts`` names the
    measures that read 0 rather than null on empty input.  Output columns:
    ``type_col``, ``value_col``, then the measures in order.
    """
    dims = list(dimensions)
    dim_cols = [f"__d{i}" for i in range(len(dims))]
    names = list(measures)
    cells = (
        df.select(
            *[dimensions[d].cast("string").alias(c) for d, c in zip(dims, dim_cols)],
            *[measures[m].alias(m) for m in names],
        )
        .groupBy(*dim_cols)
        .agg(*[F.sum(m).alias(m) for m in names])
    )
    sets = [[]] + [[c] for c in dim_cols]
    grouped = cells.groupingSets(sets, *dim_cols).agg(
        *[F.grouping(c).alias(f"__g{i}") for i, c in enumerate(dim_cols)],
        *[F.sum(m).alias(m) for m in names],
    )
    seg_type = F.lit("total")
    seg_value = F.lit(total_label)
    for i in reversed(range(len(dims))):
        hit = F.col(f"__g{i}") == 0
        seg_type = F.when(hit, F.lit(dims[i])).otherwise(seg_type)
        seg_value = F.when(hit, F.col(dim_cols[i])).otherwise(seg_value)
    labelled = grouped.select(seg_type.alias(type_col), seg_value.alias(value_col), *names)
    types = dict(labelled.dtypes)
    seed = _seed_row(df, type_col, value_col, total_label, names, set(counts), types)
    return (
        labelled.unionByName(seed)
        .groupBy(type_col, value_col)
        .agg(*[F.sum(m).alias(m) for m in names])
    )


def sums_with_total(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Column],
    counts: Sequence[str] = (),
    total_flag: str = "is_total",
) -> DataFrame:
    """Sum ``measures`` per combination of ``keys`` plus one grand-total row.

    The grand total has every key null and ``total_flag`` true; group rows have
    it false, so a null key value stays distinguishable from the total.  The
    total row always exists (counts 0, other measures null on empty input).
    """
    names = list(measures)
    cells = (
        df.select(*keys, *[measures[m].alias(m) for m in names])
        .groupBy(*keys)
        .agg(*[F.sum(m).alias(m) for m in names])
    )
    grouped = cells.groupingSets([list(keys), []], *keys).agg(
        (F.grouping_id() != 0).alias(total_flag),
        *[F.sum(m).alias(m) for m in names],
    )
    types = dict(grouped.dtypes)
    seed_cols = [F.lit(None).cast(types[k]).alias(k) for k in keys] + [F.lit(True).alias(total_flag)]
    seed_cols += [(F.lit(0) if m in counts else F.lit(None)).cast(types[m]).alias(m) for m in names]
    seed = df.sparkSession.range(1).select(*seed_cols)
    return (
        grouped.unionByName(seed)
        .groupBy(*keys, total_flag)
        .agg(*[F.sum(m).alias(m) for m in names])
    )


def histogram(df: DataFrame, value: Column, name: str, count_name: str) -> DataFrame:
    """Row count per distinct value of ``value`` (null is its own value)."""
    return df.select(value.alias(name)).groupBy(name).agg(F.count(F.lit(1)).alias(count_name))
