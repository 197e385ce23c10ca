"""Small building blocks shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.session import shared_dir

_INDEX_BITS = 33


def number_rows(df: DataFrame, order_cols: list[str], name: str = "pos",
                partitions: int | None = None) -> DataFrame:
    """Number all rows from 1 in ascending ``order_cols`` without one big task.

    Rows are range-partitioned and sorted within partitions, tagged with a
    per-partition running id, and checkpointed to the shared folder so the
    ids stay fixed if an executor is lost. Each partition's offset comes from
    a per-partition count (one row per partition, so the broadcast is bounded
    by the partition count, not the data).
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order_cols)
              .sortWithinPartitions(*order_cols)
              .withColumn("_rid", F.monotonically_increasing_id())
              .checkpoint(eager=True))
    tagged = (tagged.withColumn("_pid", F.shiftright("_rid", _INDEX_BITS))
              .withColumn("_idx", F.col("_rid").bitwiseAND(F.lit((1 << _INDEX_BITS) - 1))))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
               .select("_pid", "_off"))
    out = tagged.join(F.broadcast(offsets), "_pid")
    return out.withColumn(name, (F.col("_off") + F.col("_idx") + 1).cast("long")).drop("_rid", "_pid", "_idx", "_off")


def top_k(df: DataFrame, by: list[str], order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each ``by`` group in ``order`` and number them.

    A ``row_number`` filter plans as a window group limit, which also trims
    each partition before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= k)
