"""How much of a table one task takes.

Removing repeated rows sorts the texts of a task, which take some 15 times the room
they have in compressed files.  So tasks stay small, and larger tables get more of them.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    # Shuffles start with so many partitions, more for large tables; Spark joins those below the size above.
    # Up to 200, tasks write rows straight to files; beyond, they hold and sort them first.
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "200",
}
_READ, _, _, _PARTITIONS = TASK_SETTINGS
#: The number of partitions last chosen here; another one is the session's own.
_CHOSEN = "spark.lendlake.shufflePartitions"
#: 16 MB of compressed files are some 60 MB in a shuffle, which suit so many tasks.
TASKS_PER_READ = 8


def bound_tasks(spark: SparkSession) -> None:
    """Give the session these settings, except those it already has."""
    for name, value in TASK_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
            if name == _PARTITIONS:
                spark.conf.set(_CHOSEN, value)


def _mebibytes(size: str) -> float:
    """A size as Spark's settings have it, such as 16m, 128MB or 1048576."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) * 1024.0 ** (" kmgtp".index(unit or " ") - 2)


def fit_shuffles(table: DataFrame) -> DataFrame:
    """Let shuffles start with as many partitions as the files of ``table`` need; returns ``table``.

    The number only grows, as a query may read a small table after a large one.
    """
    conf = table.sparkSession.conf
    if (chosen := conf.get(_PARTITIONS, None)) is not None and chosen == conf.get(_CHOSEN, None):
        reads = table.rdd.getNumPartitions() * _mebibytes(conf.get(_READ)) / _mebibytes(TASK_SETTINGS[_READ])
        for name in (_PARTITIONS, _CHOSEN):
            conf.set(name, str(max(int(chosen), round(reads * TASKS_PER_READ))))
    return table
