"""Writing records and loader actions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

ACTION_SCHEMA = T.StructType([
    T.StructField("action", T.StringType()),
    T.StructField("index", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("version", T.LongType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("document", T.StringType()),
])


def write_records(df: DataFrame, path: str | None = None, format: str = "parquet",
                  mode: str = "errorifexists", **options) -> None:
    """Append each record to the log named by its ``topic``, tombstones included.

    File formats get one folder per topic (``partitionBy('topic')``). For
    ``kafka`` the topic column picks the destination topic; the source
    ``partition`` is dropped because the destination may have fewer
    partitions, and the key decides placement instead.
    """
    if format == "kafka":
        out = df.select("topic", "key", "value", *(["headers"] if "headers" in df.columns else []))
        out.write.format("kafka").options(**options).save()
        return
    # One topic's rows go to few tasks, a large topic's to several.
    df.hint("rebalance", "topic").write.mode(mode).format(format).options(**options).partitionBy("topic").save(path)


def write_actions(actions: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write loader actions as line-delimited JSON, null documents kept."""
    actions.write.mode(mode).option("ignoreNullFields", "false").json(path)
