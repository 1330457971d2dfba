"""Web archives (WARC 1.1) written and read as streams of chunks.

A payload is stored as an HTTP body in chunked transfer coding, so that neither
writer nor reader ever holds a whole record: one row is one chunk of a record.
Archives are gzip text files of Spark's own writer. Each is read from its start
to its end by one task, which carries the digest from chunk to chunk.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 16
# Shorter payloads are stored again each time: a reference would take as much room.
MIN_SHARED_BYTES = 100
_BREAK = "\r\n"


def _first_holders(records: DataFrame) -> DataFrame:
    """Adds ``refers_to``: the smallest id with the same payload, where another record holds it."""
    shared = (
        records.where(F.length("payload") >= MIN_SHARED_BYTES)
        .groupBy("digest")
        .agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    joined = records.join(shared, "digest", "left")
    return joined.withColumn("refers_to", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first"))).drop("first")


def _header(name: str, value: Column) -> Column:
    return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit(_BREAK)), F.lit(""))


def write_archive(pages: DataFrame, path: str, id_column: str = "page_id", url_column: str = "url", payload_column: str = "html") -> None:
    """Write one record per row to a new folder of archives.

    Of rows with equal payloads of at least ``MIN_SHARED_BYTES`` bytes, the one
    with the smallest id is stored in full as a response; the others become
    revisit records that refer to it. A null payload is an empty response, a null
    address is left out, and a null id is written as an empty one. Rows that
    repeat the smallest id are all responses. Other columns are ignored.
    """
    records = pages.select(
        F.col(id_column).alias("id"),
        F.regexp_replace(url_column, r"[\x00-\x20\x7f]", "%20").alias("url"),
        F.coalesce(F.col(payload_column).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    size, chunks = F.length("payload"), F.ceil(F.length("payload") / CHUNK_BYTES)
    last = size - (chunks - 1) * CHUNK_BYTES
    framing = (chunks - 1) * (len(f"{CHUNK_BYTES:X}") + 4) + F.length(F.hex(last)) + 4
    body = F.when(size > 0, size + framing).otherwise(0) + 5
    repeated = F.col("refers_to").isNotNull()
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{_BREAK}Content-Type: text/html; charset=utf-8{_BREAK}"),
        F.when(repeated, F.concat(F.lit("Content-Length: "), size.cast("string"))).otherwise("Transfer-Encoding: chunked"),
        F.lit(_BREAK),
    )
    urn = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(column).cast("string"), F.lit("")), F.lit(">"))
    head = F.concat(
        F.lit(f"WARC/1.1{_BREAK}"),
        _header("WARC-Type", F.when(repeated, "revisit").otherwise("response")),
        _header("WARC-Record-ID", urn("id")),
        _header("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Refers-To", F.when(repeated, urn("refers_to"))),
        _header("WARC-Profile", F.when(repeated, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest"))),
        _header("Content-Type", F.lit("application/http; msgtype=response")),
        _header("Content-Length", (F.length("http") + len(_BREAK) + F.when(repeated, 0).otherwise(body)).cast("string")),
        F.lit(_BREAK),
        F.col("http"),
    )
    # Row 0 of a record holds its headers, the next ones a chunk each, the last one its end.
    # Every row is followed by a line break, which is part of the format.
    rows = _first_holders(records).withColumn("http", http).withColumn("head", head)
    rows = rows.withColumn("end", F.when(repeated, 1).otherwise(chunks + 1).cast("int"))
    rows = rows.select("head", "payload", "end", repeated.alias("repeated"), F.explode(F.sequence(F.lit(0), "end")).alias("at"))
    chunk = F.substring("payload", (F.col("at") - 1) * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES))
    text = (
        F.when(F.col("at") == 0, F.col("head").cast("binary"))
        .when(F.col("at") < F.col("end"), F.concat(F.hex(F.length(chunk)).cast("binary"), F.lit(_BREAK.encode()), chunk))
        .otherwise(F.when(F.col("repeated"), F.lit(_BREAK.encode())).otherwise(F.lit(f"0{3 * _BREAK}".encode())))
    )
    writer = rows.select(text.cast("string").alias("value")).write
    writer.option("lineSep", _BREAK).option("compression", "gzip").option("maxRecordsPerFile", 0).text(path)


def _headers(lines: Iterator[bytes]) -> dict[str, str]:
    found = {}
    while line := next(lines):
        name, _, value = line.decode().partition(": ")
        found[name] = value
    return found


def _chunk(lines: Iterator[bytes], size: int) -> bytes:
    """A chunk's bytes, which may hold line breaks themselves."""
    parts, held = [next(lines)], 0
    held = len(parts[0])
    while held < size:
        parts.append(next(lines))
        held += len(_BREAK) + len(parts[-1])
    return _BREAK.encode().join(parts)


def _number(urn: str | None) -> int | None:
    digits = (urn or "").removeprefix("<urn:page:").removesuffix(">")
    return int(digits) if digits else None


def _records(lines: Iterator[bytes]) -> Iterator[dict]:
    """Each record's chunks in order, with the size and digest of the payload up to there."""
    for line in lines:
        if not line:
            continue
        if line != b"WARC/1.1":
            raise ValueError(f"expected the start of a record, found {line[:80]!r}")
        headers, _, http = _headers(lines), next(lines), _headers(lines)
        row = {"id": _number(headers["WARC-Record-ID"]), "record_type": headers["WARC-Type"], "refers_to": _number(headers.get("WARC-Refers-To"))}
        stated = headers["WARC-Payload-Digest"].removeprefix("sha256:")
        if row["record_type"] == "revisit":
            yield row | {"chunk_no": 0, "data": b"", "last": True, "payload_bytes": int(http["Content-Length"]), "payload_digest": stated}
            continue
        digest, total, number, size = hashlib.sha256(), 0, 0, int(next(lines), 16)
        while True:
            data = _chunk(lines, size) if size else b""
            digest.update(data)
            total += len(data)
            size = int(next(lines), 16) if size else 0
            yield row | {"chunk_no": number, "data": data, "last": not size, "payload_bytes": total, "payload_digest": digest.hexdigest()}
            number += 1
            if not size:
                break
        if digest.hexdigest() != stated:
            raise ValueError(f"the payload of record {row['id']} does not match its digest")


def read_archive(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of a folder of archives as a table of chunks.

    Columns: ``id``, ``record_type``, ``refers_to``, ``chunk_no``, ``data``,
    ``last``, and ``payload_bytes`` and ``payload_digest`` of the payload up to
    and including the chunk. Without ``payload``, only the last chunk of each
    record is returned, without its data. A revisit record has one row that
    states its payload's size and digest. An empty folder gives no rows.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in batch.column(0).to_pylist())
        held, size = [], 0
        for row in _records(lines):
            if payload or row["last"]:
                held.append(row if payload else row | {"data": None})
                size += 200 + (len(row["data"]) if payload else 0)
            if size > 4 << 20:
                yield pa.RecordBatch.from_pylist(held, schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, schema)

    schema = pa.schema(
        [("id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("chunk_no", pa.int64()), ("data", pa.binary()), ("last", pa.bool_()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
    )
    lines = spark.read.schema("value string").option("lineSep", _BREAK).text(path).select(F.col("value").cast("binary"))
    return lines.mapInArrow(
        parse,
        "id bigint, record_type string, refers_to bigint, chunk_no bigint, data binary, last boolean, payload_bytes bigint, payload_digest string",
    )
