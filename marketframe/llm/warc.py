"""Deduplicated web archives.

Captures whose payloads are equal are stored once. Only their headers (id, digest, length)
are shuffled to find the copies. Payloads are moved only if too many of them have copies for
the list of these to be sent to every executor. One capture of each payload stays a ``response`` record,
and the others become ``revisit`` records that refer to it. The archives are written anew,
with fresh headers for every record, and can be read back and resolved.

Archives are gzip-compressed WARC 1.1 files. A file is one gzip member.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketframe.llm.common import durable, numbers

_END = "\r\n"
_FIELDS = ["record_id", "record_type", "uri", "refers_to", "digest"]
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def resolve_revisits(pages: DataFrame, key: str, payload: str, least_bytes: int = 1000, salts: int = 32, sent_rows: int = 100_000) -> DataFrame:
    """Add ``digest`` (hexadecimal SHA-1), ``record_type`` and ``refers_to``.

    Of captures with equal payloads of at least ``least_bytes`` bytes, the one with the
    largest key is the ``response`` that the others, as ``revisit``, refer to. Smaller
    payloads are all responses. A null payload is an empty one. Up to ``sent_rows`` payloads
    with copies are looked up by every executor; if there are more, the captures are shuffled
    to them, and copies of a common payload are dealt over ``salts`` tasks. Rows that repeat the largest key are all responses.
    Columns that have the names of the added ones are replaced.
    """
    body = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    hashed = pages.drop("refers_to").withColumns({"digest": F.sha1(body), "_bytes": F.length(body), "_salt": F.pmod(F.xxhash64(key), F.lit(salts))})
    originals = durable(
        hashed.where(F.col("_bytes") >= least_bytes).groupBy("digest")
        .agg(F.max(key).alias("refers_to"), F.count("*").alias("_copies")).where("_copies > 1")
    )
    if originals.count() <= sent_rows:
        joined = hashed.join(F.broadcast(originals), "digest", "left")
    else:
        joined = hashed.join(originals.withColumn("_salt", numbers(salts)), ["digest", "_salt"], "left")
    revisit = F.coalesce(F.col("refers_to") != F.col(key), F.lit(False))
    return joined.withColumns({
        "record_type": F.when(revisit, "revisit").otherwise("response"),
        "refers_to": F.when(revisit, F.col("refers_to")),
    }).drop("_bytes", "_salt", "_copies")


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null value. Control characters would end the line."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\x00-\x20\x7f]+", "%20"), F.lit(_END)), F.lit(""))


def write_archives(records: DataFrame, path: str, key: str, uri: str, payload: str, file_records: int = 4_000) -> None:
    """Write resolved captures as WARC files below ``path``, ``file_records`` in a file at most.

    Revisit records keep the headers only. A null address is left out.
    """
    own, original = (F.concat(F.lit("<urn:capture:"), F.col(c).cast("string"), F.lit(">")) for c in (key, "refers_to"))
    revisit = F.col("record_type") == "revisit"
    body = F.when(revisit, "").otherwise(F.coalesce(F.col(payload), F.lit("")))
    block = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}{_END}"), body)
    record = F.concat(
        F.lit(f"WARC/1.1{_END}"),
        _header("WARC-Type", F.col("record_type")),
        _header("WARC-Record-ID", own),
        _header("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col(uri)),
        _header("WARC-Refers-To", original),
        _header("WARC-Profile", F.when(revisit, _PROFILE)),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.lit(f"Content-Type: application/http;msgtype=response{_END}"),
        _header("Content-Length", F.octet_length(block).cast("string")),
        F.lit(_END), block,
    )
    (
        records.select(record.alias("value")).write
        .option("lineSep", _END * 2).option("compression", "gzip").option("maxRecordsPerFile", file_records).text(path)
    )


def parse_records(content: bytes) -> Iterator[dict]:
    """Records of one WARC file, plain or gzip-compressed (with one member or many)."""
    stream = gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := stream.readline()).strip():
            field, _, value = line.decode().partition(":")
            headers[field.strip().lower()] = value.strip()
        block = stream.read(int(headers.get("content-length", 0)))
        captured = headers.get("content-type", "").startswith("application/http")
        bare = {k: re.sub(r"^<urn:capture:|>$", "", headers[k]) for k in ("warc-record-id", "warc-refers-to") if k in headers}
        yield {
            "record_id": bare.get("warc-record-id"), "record_type": headers.get("warc-type"),
            "uri": headers.get("warc-target-uri"), "refers_to": bare.get("warc-refers-to"),
            "digest": headers.get("warc-payload-digest", "").removeprefix("sha1:") or None,
            "payload": block.partition(b"\r\n\r\n")[2] if captured else block,
        }


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files below ``path``.

    Columns are ``record_id``, ``record_type``, ``uri``, ``refers_to``, ``digest`` and
    ``payload`` (binary, without HTTP headers).
    """
    schema = pa.schema([*((f, pa.string()) for f in _FIELDS), ("payload", pa.binary())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch[0]:
                held, size = [], 0
                for record in parse_records(content.as_py()):
                    held.append(record)
                    size += len(record["payload"])
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInArrow(parse, ", ".join(f"{f} string" for f in _FIELDS) + ", payload binary")


def captured_payloads(records: DataFrame) -> DataFrame:
    """Records with ``payload_bytes`` and ``payload_digest``, revisits taking their original's.

    A revisit whose original is missing has null in both. Where responses share an id, the
    original is the one with the revisit's digest.
    """
    response = F.col("record_type") == "response"
    own = durable(records.select(
        "record_id", "record_type", "uri", "refers_to", "digest",
        F.when(response, F.length("payload")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha1("payload")).alias("payload_digest"),
    ))
    originals = own.where(response).dropDuplicates(["record_id", "digest"]).select(
        F.col("record_id").alias("refers_to"), F.col("digest").alias("_digest"), "payload_bytes", "payload_digest",
    )
    same = F.coalesce(F.col("digest") == F.col("_digest"), F.lit(True))
    revisits = own.where(~F.coalesce(response, F.lit(False))).drop("payload_bytes", "payload_digest").alias("r").join(
        originals.alias("o"), (F.col("r.refers_to") == F.col("o.refers_to")) & same, "left",
    ).select("record_id", "record_type", "uri", "r.refers_to", "payload_bytes", "payload_digest")
    return own.where(response).drop("digest").unionByName(revisits)
