"""Stored layers and the end-to-end batch.

``store_silver`` writes the clean tables and their quarantines.  A fact table
and its quarantine come from one pass: typed rows get a ``quarantined`` flag
from a single left join against the parent keys and are written once,
partitioned by the flag, so the clean table is the ``quarantined=false``
partition and the quarantine is ``quarantined=true``.  Rows are counted as they
are written, not by another scan.  Each
parent is read back from storage before its children are checked, which cuts
lineage between layers and makes the cascade (orphan loans quarantine their
installments) explicit.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.operators import flag_orphans
from lendlake.plans import gold
from lendlake.plans.silver import (
    clean_customers,
    clean_loan_applications,
    flag_orphan_disbursements,
    flag_orphan_installments,
    typed_disbursements,
    typed_installments,
)
from lendlake.sources import VersionedStore, read_csv_delivery, read_table, write_sorted_csv, write_table
from lendlake.sources.extracts import RAW_COLUMNS, check_columns
from lendlake.sources.sinks import CSV_TEXT
from lendlake.sources.tasks import fit_shuffles

SILVER_TABLES = ["customers", "loan_applications", "disbursements", "installments",
                 "quarantine_orphan_disbursements", "quarantine_orphan_installments"]


def ingest_bronze(raw: dict[str, DataFrame]) -> DataFrame:
    """Rows (repeats included) and columns of each raw extract."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count", F.lit(len(df.columns)).alias("column_count"))
        for name, df in raw.items()
    ]
    return reduce(DataFrame.unionByName, parts)


def load_deliveries(spark: SparkSession, source_dir: str, root: str, multiline: bool = False) -> dict[str, DataFrame]:
    """Load every raw table from its CSV files below ``source_dir`` and store it, malformed records apart.

    Returns the stored tables; malformed records lie in ``malformed/<table>`` below
    ``root`` with their file, full text and the reason.
    """
    tables = {}
    for name, columns in RAW_COLUMNS.items():
        found = read_csv_delivery(spark, f"{source_dir}/{name}.csv", columns, multiline)
        write_table(found.rows, f"{root}/{name}")
        write_table(found.malformed, f"{root}/malformed/{name}")
        tables[name] = fit_shuffles(read_table(spark, f"{root}/{name}", found.rows.schema))
    return tables


def stack_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """The rows of all raw tables under one set of columns, null where a table lacks one."""
    columns = dict.fromkeys(c for names in RAW_COLUMNS.values() for c in names)
    parts = [df.select(F.lit(name).alias("table_name"), *[F.col(c) if c in RAW_COLUMNS[name] else F.lit(None).cast("string").alias(c) for c in columns])
             for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _flag(df: DataFrame):
    # Partition values are read back as text; "true"/"false" cast to boolean.
    return df["quarantined"].cast("boolean")


@dataclass
class SilverStore:
    """Paths of a stored silver layer, and the schemas its tables were written with."""

    root: str
    schemas: dict[str, StructType] = field(default_factory=dict)

    def path(self, table: str) -> str:
        if table in ("disbursements", "quarantine_orphan_disbursements"):
            return f"{self.root}/disbursements_checked"
        if table in ("installments", "quarantine_orphan_installments"):
            return f"{self.root}/installments_checked"
        return f"{self.root}/{table}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        df = read_table(spark, self.path(table), self.schemas.get(self.path(table)))
        if table in ("disbursements", "installments"):
            return df.where(~_flag(df)).drop("quarantined")
        if table.startswith("quarantine_"):
            return df.where(_flag(df)).drop("quarantined")
        return df

    def tables(self, spark: SparkSession) -> dict[str, DataFrame]:
        return {t: self.read(spark, t) for t in SILVER_TABLES}


def _write_counted(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> dict:
    """Write ``df`` and count its rows while they are written."""
    quarantined = F.col("quarantined") if partition_by else F.lit(False)
    written = Observation()
    write_table(df.observe(written, F.count_if(~quarantined).alias("clean"), F.count_if(quarantined).alias("quarantined")), path, partition_by)
    return written.get


def store_silver(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> tuple[SilverStore, dict[str, int]]:
    """Write the six silver tables below ``root`` (overwriting) and return their row counts."""
    for name, cols in RAW_COLUMNS.items():
        check_columns(raw[name], name, cols)
    store = SilverStore(root)

    def write(df: DataFrame, table: str, partition_by: tuple[str, ...] = ()) -> dict:
        store.schemas[store.path(table)] = df.schema
        return _write_counted(df, store.path(table), partition_by)

    counts: dict[str, int] = {}
    counts["customers"] = write(clean_customers(raw["customers"]), "customers")["clean"]
    counts["loan_applications"] = write(clean_loan_applications(raw["loan_applications"]), "loan_applications")["clean"]
    apps = store.read(spark, "loan_applications")
    d = write(flag_orphan_disbursements(typed_disbursements(raw["disbursements"]), apps), "disbursements", ("quarantined",))
    counts["disbursements"], counts["quarantine_orphan_disbursements"] = d["clean"], d["quarantined"]
    disb = store.read(spark, "disbursements")
    i = write(flag_orphan_installments(typed_installments(raw["installments"]), disb), "installments", ("quarantined",))
    counts["installments"], counts["quarantine_orphan_installments"] = i["clean"], i["quarantined"]
    return store, counts


def counts_frame(spark: SparkSession, counts: dict[str, int]) -> DataFrame:
    """A (table_name, row_count) frame from a small dict of counts."""
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], "table_name string, row_count long")


def build_gold(spark: SparkSession, store: SilverStore,
               cutoff: dt.date | str = gold.DEFAULT_CUTOFF) -> DataFrame:
    """Publish the star schema over the stored silver tables and stack the three metrics."""
    t = store.tables(spark)
    gold.register_star_schema(spark, t["customers"], t["loan_applications"], t["disbursements"],
                              t["installments"])
    return gold.gold_from_views(spark, cutoff)


def run_batch(spark: SparkSession, raw: dict[str, DataFrame], root: str,
              cutoff: dt.date | str = gold.DEFAULT_CUTOFF) -> DataFrame:
    """Raw extracts in; silver, quarantines, metric tables and metric CSV files out.

    Every output is overwritten, so a rerun over the same input replaces the
    previous run.  Returns the stacked metrics as stored.
    """
    store, _ = store_silver(spark, raw, f"{root}/silver")
    return store_metrics(build_gold(spark, store, cutoff), root)


def store_metrics(stacked: DataFrame, root: str) -> DataFrame:
    """Store the stacked metrics with their types, and each as a sorted CSV file; returns them as stored.

    Table and files become current together; until then the previous ones stay whole.
    """
    store = VersionedStore(stacked.sparkSession, f"{root}/gold", buckets=1)
    store.put("metrics", stacked, "metric")
    metrics, files = store.read("metrics"), f"{root}/gold/files-{uuid.uuid4().hex}"
    for metric, cols in METRIC_FILE_COLUMNS.items():
        one = metrics.where(F.col("metric") == metric).select(
            "segment_type", "segment_value", *[F.col(src).alias(dst) for src, dst in cols])
        write_sorted_csv(one, f"{files}/{metric}_csv", gold.METRIC_SORT)
    store.publish(files=files)
    return metrics


def read_metric_files(spark: SparkSession, root: str) -> DataFrame:
    """The current metric CSV files below ``root``, stacked like the stored metrics."""
    files, parts = VersionedStore(spark, f"{root}/gold").facts["files"], []
    for metric, cols in METRIC_FILE_COLUMNS.items():
        kinds = [f"{name} {'double' if source == 'value' else 'bigint'}" for source, name in cols]
        file = spark.read.options(**CSV_TEXT, multiLine=True).csv(f"{files}/{metric}_csv", schema=", ".join(["segment_type string, segment_value string", *kinds]))
        held = {source: F.col(name) for source, name in cols}
        parts.append(file.select(F.lit(metric).alias("metric"), "segment_type", "segment_value", *[
            held.get(c, F.lit(None).cast("bigint")).alias(c) for c in ("hit_count", "row_count", "value")]))
    return reduce(DataFrame.unionByName, parts)


def compare_metric_files(spark: SparkSession, root: str) -> DataFrame:
    """Every metric row found in the stored table or in the CSV files, and whether both hold it alike."""
    key, values = gold.STACKED_COLUMNS[:3], gold.STACKED_COLUMNS[3:]
    stored = VersionedStore(spark, f"{root}/gold").read("metrics").withColumn("here", F.lit(True)).alias("stored")
    files = read_metric_files(spark, root).withColumn("here", F.lit(True)).alias("files")
    same = lambda names: reduce(Column.__and__, [F.col(f"stored.{c}").eqNullSafe(F.col(f"files.{c}")) for c in names])
    either = lambda c: F.when(F.col("stored.here"), F.col(f"stored.{c}")).otherwise(F.col(f"files.{c}")).alias(c)
    return stored.join(files, same(key), "full_outer").select(*map(either, [*key, *values]), same(["here", *values]).alias("matches"))


# Metric file columns: (stacked column, file column) after the two segment columns.
METRIC_FILE_COLUMNS = {
    "approval_rate": [("hit_count", "approved_count"), ("row_count", "total_count"), ("value", "approval_rate")],
    "time_to_disbursement": [("row_count", "disbursed_count"), ("value", "avg_days_to_disbursement")],
    "delinquency_rate": [("hit_count", "delinquent_count"), ("row_count", "due_count"),
                         ("value", "delinquency_rate")],
}


def strict_referential_cleaning(spark: SparkSession, raw: dict[str, DataFrame], root: str) -> DataFrame:
    """Silver with applications of unknown customers quarantined too, cascading to loans.

    Kept rows and quarantined rows (with the reason) of each fact table are
    written in one pass, partitioned by the flag.  Returns kept and
    quarantined counts per table.
    """
    customers = clean_customers(raw["customers"])
    write_table(customers, f"{root}/customers")
    customers = read_table(spark, f"{root}/customers")
    steps = [
        ("loan_applications", clean_loan_applications(raw["loan_applications"]), True, "customer_id",
         "missing customer"),
        ("disbursements", typed_disbursements(raw["disbursements"]), False, "application_id",
         "missing application"),
        ("installments", typed_installments(raw["installments"]), True, "disbursement_id",
         "missing disbursement"),
    ]
    counts = {}
    parent = customers
    for name, child, unique_parent, key, reason in steps:
        flagged = flag_orphans(child, parent, key, flag="quarantined", unique_parent=unique_parent).withColumn(
            "quarantine_reason", F.when(F.col("quarantined"), F.lit(reason)))
        got = _write_counted(flagged, f"{root}/{name}_checked", ("quarantined",))
        counts[name] = (got["clean"], got["quarantined"])
        stored = read_table(spark, f"{root}/{name}_checked", flagged.schema)
        parent = stored.where(~_flag(stored))
    return spark.createDataFrame([(k, int(a), int(b)) for k, (a, b) in counts.items()],
                                 "table_name string, kept_rows long, quarantined_rows long")
