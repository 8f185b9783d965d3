"""Reading tables: how many partitions they come in."""

from docfold.sources.records import read_records
from docfold.sources.tables import read_table, table_path


def test_rows_are_dealt_out_only_when_asked(spark, sf001):
    path = table_path(sf001, "change_log")
    stored = spark.read.parquet(path).rdd.getNumPartitions()
    assert read_table(spark, sf001, "change_log").rdd.getNumPartitions() == stored
    assert read_records(spark, path).rdd.getNumPartitions() == stored
    spark.conf.set("spark.docfold.inputPartitions", "5")
    try:
        assert read_table(spark, sf001, "change_log").rdd.getNumPartitions() == 5
    finally:
        spark.conf.unset("spark.docfold.inputPartitions")
