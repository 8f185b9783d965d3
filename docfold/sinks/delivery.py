"""Delivery to external systems: a message broker and a search cluster.

Both take routed records (destination, key, offset, partition, value,
is_delete). Nothing is sent unless a broker or endpoint is given.
"""

from __future__ import annotations

import json
import time
import urllib.error
import urllib.request
from typing import Callable, Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docfold.sources.records import HEADER_TYPE

#: The header that says where in the source log a record comes from.
POSITION_HEADER = "source-position"


def broker_records(routed: DataFrame) -> DataFrame:
    """Records as a broker producer writes them: topic = destination, the key,
    the payload (null for a delete, a tombstone), and a header carrying the
    source position so consumers can drop re-deliveries."""
    position = F.concat_ws("/", F.col("source_topic"), F.col("partition").cast("string"),
                           F.col("offset").cast("string"))
    header = F.array(F.struct(F.lit(POSITION_HEADER).alias("key"),
                              F.encode(position, "UTF-8").alias("value"))).cast(HEADER_TYPE)
    return routed.select(
        F.col("destination").alias("topic"), "key",
        F.when(~F.col("is_delete"), F.col("value")).alias("value"),
        header.alias("headers"), F.col("offset"))


def deliver(records: DataFrame, bootstrap_servers: str, **options) -> None:
    """Produce records with Spark's Kafka sink (``topic`` column per row).

    Delivery is at least once: a task that Spark runs again sends its records
    again. A consumer that has to see each one once reads through
    ``delivered_once``.
    """
    (records.select("topic", "key", "value", "headers").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("kafka.enable.idempotence", "true").option("kafka.acks", "all")
     .options(**options).save())


def delivered_once(records: DataFrame) -> DataFrame:
    """Records read back from the broker, each source position once per topic: of
    repeats, the one with the lowest offset. Records without a position header
    come from other producers and all stay."""
    position = F.try_element_at(F.filter("headers", lambda h: h["key"] == POSITION_HEADER), F.lit(1))["value"]
    own = F.when(position.isNull(), F.struct("partition", "offset"))
    first = F.min_by(F.struct(*records.columns), F.struct("offset", "partition"))
    return records.groupBy("topic", position.alias("_source"), own.alias("_own")).agg(first.alias("_first")).select("_first.*")


def bulk_lines(actions: DataFrame) -> DataFrame:
    """Search-index bulk request lines for each loader action.

    ``meta`` is the action line; upserts carry the document in ``source``.
    The version is passed as an external version, so the cluster rejects an
    action older than what it holds and a retry or replay changes nothing.
    Line breaks between the tokens of a document become spaces, because a bulk
    request ends each document at one.
    """
    meta_fields = F.struct(F.col("index").alias("_index"), F.col("id").alias("_id"),
                           F.col("version").alias("version"),
                           F.lit("external_gte").alias("version_type"))
    meta = F.when(F.col("action") == "delete", F.to_json(F.struct(meta_fields.alias("delete")))) \
        .otherwise(F.to_json(F.struct(meta_fields.alias("index"))))
    return actions.select("index", "id", "version", "action", meta.alias("meta"),
                          F.translate("document", "\r\n", "  ").alias("source"))


# Replies that ask to send an action again, and the one that says a newer version is stored.
BUSY, CONFLICT = 429, 409


def post_bulk(endpoint: str, body: bytes) -> dict:
    """Send one bulk request and return the cluster's reply."""
    request = urllib.request.Request(endpoint.rstrip("/") + "/_bulk", data=body, method="POST",
                                     headers={"Content-Type": "application/x-ndjson"})
    with urllib.request.urlopen(request, timeout=60) as response:
        return json.loads(response.read())


def send_actions(actions: list[str], post: Callable[[bytes], dict], retries: int = 5, backoff: float = 0.5) -> None:
    """Send bulk actions until the cluster has taken each one.

    Actions it was too busy for or failed on are sent again, alone. A version
    conflict means that a newer version is stored already. Any other refusal
    would come back each time, so it raises an error once the rest is sent.
    """
    refused: list[str] = []
    for attempt in range(retries + 1):
        if attempt:
            time.sleep(backoff * 2 ** (attempt - 1))
        try:
            items = post("".join(actions).encode("utf-8"))["items"]
        except urllib.error.HTTPError as error:
            if attempt == retries or (error.code < 500 and error.code != BUSY):
                raise
            continue
        except OSError:
            if attempt == retries:
                raise
            continue
        again = []
        for action, item in zip(actions, items, strict=True):
            result = next(iter(item.values()))
            status = result["status"]
            if status == BUSY or status >= 500:
                again.append(action)
            elif status >= 400 and status != CONFLICT and not (status == 404 and "delete" in item):
                refused.append(f"{result.get('_index')}/{result.get('_id')}: {status} {result.get('error')}")
        actions = again
        if not actions:
            break
    if actions or refused:
        raise RuntimeError(f"{len(actions)} actions kept failing, {len(refused)} were refused, first: {refused[:3]}")


def requests(rows: Iterable, most_bytes: int) -> Iterator[list[str]]:
    """Group actions into requests of at most ``most_bytes``, one action at least."""
    chunk, size = [], 0
    for row in rows:
        action = "".join(f"{line}\n" for line in (row["meta"], row["source"]) if line is not None)
        length = len(action.encode("utf-8"))
        if chunk and size + length > most_bytes:
            yield chunk
            chunk, size = [], 0
        chunk.append(action)
        size += length
    if chunk:
        yield chunk


def send_bulk(lines: DataFrame, endpoint: str, request_bytes: int = 8 << 20, retries: int = 5,
              backoff: float = 0.5) -> None:
    """Send the bulk lines of every partition; see ``send_actions`` for retries."""
    def send_partition(rows: Iterable) -> None:
        for actions in requests(rows, request_bytes):
            send_actions(actions, lambda body: post_bulk(endpoint, body), retries, backoff)

    lines.select("meta", "source").foreachPartition(send_partition)
