"""Bounded samples of labelled documents, to train classifiers on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RANGE = 1 << 30


def labelled_sample(labelled: DataFrame, per_label: int) -> DataFrame:
    """At most `per_label` rows of each label, the same ones each time. Reads doc_id and label.

    A first cut by hash leaves few more rows than are wanted, so that no label's rows are ranked
    as a whole. The rates are one row a label, fewer than the sample itself, so they are broadcast
    and no label's rows meet in one task.
    """
    labelled = labelled.select("doc_id", "label").where("doc_id IS NOT NULL AND label IS NOT NULL")
    place = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("sample")), F.lit(_RANGE))
    rates = labelled.groupBy(F.col("label").alias("of_label")).agg((F.lit(_RANGE * 1.5 * per_label) / F.count("*") + 16).alias("below"))
    near = labelled.withColumn("place", place).join(F.broadcast(rates), F.col("label") == F.col("of_label")).where("place <= below")
    first = Window.partitionBy("label").orderBy("place", "doc_id")
    return near.withColumn("number", F.row_number().over(first)).where(F.col("number") <= per_label).select("doc_id", "label", "number")
