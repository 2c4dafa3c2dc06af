"""WARC archives of web pages, and a global index of the captures in them.

Archives are gzip files of WARC/1.1 records, written and read by Spark's text format: the
first header line of each record names the archive set, and the two together separate the
records. Of equal payloads one is stored; later captures of it are revisit records."""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meteolake.llm.run_merge import merge_runs

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD_END = "\r\n\r\n"
INDEX = """url_key string, captured_at string, page_id long, url string, record_type string, payload_bytes long,
    payload_digest string, refers_to long, archive string, record_offset long"""


def _separator(archive_set: str) -> str:
    return f"WARC/1.1\r\nWARC-Archive-Set: {archive_set}\r\n"


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """`pages` with payload, digest, and the smallest page_id of equal payloads as refers_to."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    rows = pages.select("page_id", "url", "captured_at", payload.alias("payload"))
    rows = rows.withColumns({"digest": F.sha2("payload", 256), "payload_bytes": F.octet_length("payload").cast("long")})
    # Only digests and ids take part in finding copies; payloads move once, by page_id.
    captures = rows.filter(F.col("payload_bytes") >= min_revisit_bytes).select("page_id", "digest")
    originals = captures.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    revisits = captures.join(originals.drop("n"), "digest").filter("page_id > refers_to").distinct()
    return rows.join(revisits, ["page_id", "digest"], "left")


def write_archives(pages: DataFrame, path: str, min_revisit_bytes: int = 100) -> str:
    """Write one record per row of `pages` (page_id, url, html, captured_at), and return the
    name of the archive set, which reading needs.

    Equal payloads of at least `min_revisit_bytes` are stored once, under the smallest
    page_id; their other captures become revisit records. A null html is an empty payload,
    a null url leaves out its header. Repeated rows are written each. Other columns are not
    read."""
    archive_set = uuid4().hex

    def lay_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for batch in batches:
            records = []
            for row in batch.to_pylist():
                revisit = row["refers_to"] is not None
                block = HTTP_HEAD if revisit else HTTP_HEAD + row["payload"]
                headers = {
                    "WARC-Type": "revisit" if revisit else "response",
                    "WARC-Record-ID": f"<urn:page:{row['page_id']}>",
                    "WARC-Date": row["captured_at"],
                    "WARC-Target-URI": row["url"] and row["url"].replace("\r", "%0D").replace("\n", "%0A"),
                    "WARC-Payload-Digest": f"sha256:{row['digest']}",
                    "WARC-Refers-To": f"<urn:page:{row['refers_to']}>" if revisit else None,
                    "WARC-Profile": REVISIT_PROFILE if revisit else None,
                    "Payload-Length": row["payload_bytes"],
                    "Record-Offset": offset,
                    "Content-Type": "application/http; msgtype=response",
                    "Content-Length": len(block.encode()),
                }
                head = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value is not None)
                records.append(f"{_separator(archive_set)}{head}\r\n{block}")
                offset += len(records[-1].encode()) + len(RECORD_END)
            yield pa.RecordBatch.from_arrays([pa.array(records, pa.string())], ["value"])

    rows = _with_originals(pages, min_revisit_bytes).mapInArrow(lay_out, "value string")
    rows.write.option("lineSep", RECORD_END).option("compression", "gzip").text(path)
    return archive_set


def url_key(url: Column) -> Column:
    """Sort key of a URL: host names from the top domain down, then port, path and query."""
    parts = F.regexp_extract(F.lower(url), r"^(?:[a-z][a-z0-9+.-]*://)?(?:www\d*\.)?([^/:?#]*)", 1)
    rest = F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/:?#]*([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(parts, r"\.")), ","), F.lit(")"), rest)


def read_archives(spark: SparkSession, path: str, archive_set: str) -> DataFrame:
    """The index entry and payload of each record, in the columns of INDEX and `payload`.

    A response's length and digest are taken from the payload as read; a revisit holds none,
    so its headers give those of the full payload."""
    records = spark.read.option("lineSep", _separator(archive_set)).text(path)
    parts = F.split("value", RECORD_END, 3)
    rows = records.filter("value != ''").select(
        F.expr("_metadata.file_name").alias("archive"),
        F.str_to_map(parts[0], F.lit("\r\n"), F.lit(": ")).alias("headers"),
        parts[2].substr(F.lit(1), F.length(parts[2]) - len(RECORD_END)).alias("payload"),
    )
    header = F.col("headers").getItem
    response = header("WARC-Type") == "response"
    page_of = lambda name: F.regexp_extract(header(name), r"(-?\d+)>$", 1).try_cast("long")
    return rows.select(
        url_key(F.coalesce(header("WARC-Target-URI"), F.lit(""))).alias("url_key"),
        header("WARC-Date").alias("captured_at"),
        page_of("WARC-Record-ID").alias("page_id"),
        header("WARC-Target-URI").alias("url"),
        header("WARC-Type").alias("record_type"),
        F.when(response, F.octet_length("payload")).otherwise(header("Payload-Length").cast("long")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(F.substring_index(header("WARC-Payload-Digest"), ":", -1)).alias("payload_digest"),
        page_of("WARC-Refers-To").alias("refers_to"),
        "archive",
        header("Record-Offset").cast("long").alias("record_offset"),
        "payload",
    )


def write_index_runs(captures: DataFrame, path: str) -> None:
    """Write index entries as runs: files that are each sorted by URL key and time."""
    entries = captures.select(*[c.split()[0] for c in INDEX.split(",")])
    in_order = entries.sortWithinPartitions("url_key", "captured_at", "page_id")
    in_order.withColumn("run", F.spark_partition_id()).write.parquet(path)


def merge_index(spark: SparkSession, path: str) -> DataFrame:
    """All index entries by URL key, capture time and page_id: each page's history in one piece.

    Ranges of keys are merged in parallel. A task holds the entries of its range, which is a
    partition of the shuffle, and merges the runs' shares of it with a loser tree."""

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        entries = pd.concat([*batches, pd.DataFrame()], ignore_index=True)
        if len(entries):
            keys = list(zip(entries["url_key"], entries["captured_at"], entries["page_id"], entries.index))
            # A shuffle keeps no order, so each run's share is put right; in order, that is one pass.
            runs = [sorted(keys[i] for i in rows) for rows in entries.groupby("run", sort=False).indices.values()]
            order = [key[-1] for key in merge_runs(runs)]
            yield entries.iloc[order].drop(columns="run")

    by_range = spark.read.parquet(path).repartitionByRange("url_key", "captured_at", "page_id")
    return by_range.mapInPandas(merge, INDEX)
