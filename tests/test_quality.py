"""Title spellings, level codes and versions on rows built by the test."""

import datetime as dt
import re
import unicodedata

from pyspark.sql import functions as F

from paylens.operators import keys


def test_parts_of_a_large_table_stay_bounded(spark):
    rows = spark.range(10_000).withColumnRenamed("id", "report_id")
    dealt = keys.dealt_by_key(rows, "report_id", most=100)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 10_000 and max(sizes) < 200
    assert keys.dealt_by_key(rows, "report_id") is rows


def test_one_large_part_is_dealt_out_though_few_parts_are_enough(spark):
    rows = spark.range(1_000, numPartitions=1).withColumnRenamed("id", "report_id")
    dealt = keys.dealt_by_key(rows, "report_id", most=250)
    sizes = [r["count"] for r in dealt.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 1_000 and max(sizes) < 400
