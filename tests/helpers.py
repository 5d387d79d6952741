"""Small builders for hand-written test tables."""

from pyspark.sql import functions as F

from lendlake.sources.extracts import RAW_COLUMNS


def raw(spark, table, rows):
    """A raw text table from tuples in the extract's column order."""
    schema = ", ".join(f"{c} string" for c in RAW_COLUMNS[table])
    return spark.createDataFrame(rows, schema)


def rows_by(df, key):
    return {r[key]: r for r in df.collect()}


def segment_map(df, *cols):
    return {(r["segment_type"], r["segment_value"]): tuple(r[c] for c in cols) for r in df.collect()}


def typed_apps(spark, rows):
    """Narrow typed applications: (application_id, product, channel, applied_at, status)."""
    df = spark.createDataFrame(rows, "application_id string, product string, channel string, applied_at string, status string")
    return df.withColumn("applied_at", F.to_date("applied_at"))
