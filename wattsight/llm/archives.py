"""Converting legacy ARC web archives to WARC, and reading WARC files.

An ARC file is a run of records, each a header line that ends in the length of its content. The
first record describes the file and names the version of the header lines. Conversion gives every
record an identifier, a timestamp, a type and digests as WARC requires. Of records with the same
payload one is kept in full and the others refer to it.

Files are read with Spark's own readers and written by its text writer, so they can lie in any
store that Spark reaches, and a lost task leaves no half-written file behind.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattsight.llm.tables import join_lookup, limit_batches, store

# Fields of a record's header line by version of the file; the URL comes first and may hold spaces.
ARC_FIELDS = {
    "1": ("url", "ip", "archived", "content_type", "length"),
    "2": ("url", "ip", "archived", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
BATCH_BYTES = 16_000_000

ARC_RECORD = ("record_id string, url string, ip string, archived string, content_type string, http_headers binary,"
              " payload binary, payload_bytes long, payload_digest string, block_digest string, complete boolean")
WARC_RECORD = ("record_id string, record_type string, refers_to string, url string, archived string, http_headers string,"
               " payload binary, payload_bytes long, payload_digest string, valid boolean")


def digest(*parts: bytes) -> str:
    """SHA-1 of the joined ``parts`` in base 32."""
    sha = hashlib.sha1()
    for part in parts:
        sha.update(part)
    return base64.b32encode(sha.digest()).decode()


def opened(content: bytes) -> io.BufferedReader:
    """The bytes of a file, unpacked as they are read if it is compressed."""
    raw = io.BytesIO(content)
    return io.BufferedReader(gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw)


def split_http(content: bytes) -> tuple[bytes, bytes]:
    """HTTP headers with the blank line behind them, and the payload."""
    if content.startswith(b"HTTP/") and (end := re.search(rb"\r?\n\r?\n", content)):
        return content[: end.end()], content[end.end():]
    return b"", content


def in_batches(records: Iterator[dict], schema: str) -> Iterator[pd.DataFrame]:
    """Frames of records with about ``BATCH_BYTES`` of payload each."""
    columns = [c.split()[0] for c in schema.split(",")]
    batch, size = [], 0
    for record in records:
        batch.append(record)
        size += len(record["payload"] or b"") + 500
        if size > BATCH_BYTES:
            yield pd.DataFrame(batch, columns=columns)
            batch, size = [], 0
    if batch:
        yield pd.DataFrame(batch, columns=columns)


def arc_records(path: str, content: bytes) -> Iterator[dict]:
    """Records of one ARC file. Lines that are no header line are passed over."""
    file, fields = opened(content), ARC_FIELDS["1"]
    while line := file.readline():
        parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(fields) - 1)
        if line.startswith(b"filedesc:"):
            parts = line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", 4)
            about = file.read(int(parts[-1]))
            fields = ARC_FIELDS.get(about[:1].decode("latin-1"), fields)
            continue
        if len(parts) != len(fields) or not parts[-1].isdigit():
            continue
        record, at = dict(zip(fields, parts)), file.tell() if not isinstance(file.raw, gzip.GzipFile) else file.raw.tell()
        data = file.read(int(record["length"]))
        headers, payload = split_http(data)
        name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path}#{at} {line!r}")
        yield record | {
            "record_id": f"urn:uuid:{name}", "http_headers": headers, "payload": payload, "payload_bytes": len(payload),
            "payload_digest": digest(payload), "block_digest": digest(data), "complete": len(data) == int(record["length"]),
        }


def read_arc(files: DataFrame, with_payload: bool = True) -> DataFrame:
    """Records of ARC files, plain or gzip; ``files`` has ``path`` and ``content``, as Spark's ``binaryFile`` gives them."""

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (r if with_payload else r | {"payload": None, "http_headers": r["http_headers"]}
                   for frame in frames for path, content in zip(frame["path"], frame["content"])
                   for r in arc_records(path, content or b""))
        yield from in_batches(records, ARC_RECORD)

    limit_batches(files.sparkSession)
    return files.select("path", "content").mapInPandas(parse, ARC_RECORD)


def http_header(headers: Column, name: str) -> Column:
    """Value of an HTTP header, null if missing."""
    return F.nullif(F.regexp_extract(headers, rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))


def convert_arc(files: DataFrame, keep_largest: Column | None = None, min_payload: int = 0) -> DataFrame:
    """WARC records of the ARC files in ``files``: their fields, and ``record``, the bytes to write.

    Among records with the same payload of at least ``min_payload`` bytes, the one with the largest
    ``keep_largest`` (by default the time of archiving), then the largest identifier, becomes a
    ``response`` and the others a ``revisit`` that refers to it and keeps its own HTTP headers only.
    Shorter payloads are all kept. A file without records gives none; a record that was cut off keeps what is there and is marked as truncated.
    """
    order = F.col("archived") if keep_largest is None else keep_largest
    copies = (
        read_arc(files, with_payload=False).where(F.col("payload_bytes") >= min_payload)
        .groupBy("payload_digest")
        .agg(F.max(F.struct(order.alias("order"), "record_id")).alias("kept"), F.count("*").alias("n"))
        .where("n > 1").select("payload_digest", F.col("kept.record_id").alias("original"))
    )
    records = join_lookup(read_arc(files), store(copies, "repeated-payloads"), ["payload_digest"], "left")
    revisit = F.coalesce((F.col("original") != F.col("record_id")) & (F.col("payload_bytes") >= min_payload), F.lit(False))
    stamp = F.date_format(F.try_to_timestamp(F.substring("archived", 1, 14), F.lit("yyyyMMddHHmmss")), "yyyy-MM-dd'T'HH:mm:ss'Z'")
    block = F.when(revisit, F.col("http_headers")).otherwise(F.concat("http_headers", "payload"))
    web = F.length("http_headers") > 0
    kind = F.when(revisit, "revisit").when(web, "response").otherwise("resource")

    def line(name: str, value: Column) -> Column:
        return F.coalesce(F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")), F.lit(""))

    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", kind),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.coalesce(stamp, F.lit("1970-01-01T00:00:00Z"))),
        line("WARC-Target-URI", F.col("url")), line("WARC-IP-Address", F.nullif("ip", F.lit("0.0.0.0"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_digest")),
        line("WARC-Block-Digest", F.when(~revisit, F.concat(F.lit("sha1:"), "block_digest"))),
        line("WARC-Refers-To", F.when(revisit, F.concat(F.lit("<"), "original", F.lit(">")))),
        line("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("WARC-Truncated", F.when(~F.col("complete"), F.lit("unspecified"))),
        line("Content-Type", F.when(web, F.lit("application/http; msgtype=response")).otherwise(F.col("content_type"))),
        line("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    return records.select("record_id", kind.alias("record_type"), F.when(revisit, F.col("original")).alias("refers_to"), "url",
                          F.concat(header.cast("binary"), block, F.lit("\r\n\r\n").cast("binary")).alias("record"))


def write_warc(records: DataFrame, folder: str, records_per_file: int = 20_000) -> None:
    """Write the ``record`` column as compressed WARC files into a new ``folder``."""
    # The text writer ends every row with a line feed, which is the last byte of a record.
    row = F.expr("substring(record, 1, length(record) - 1)").cast("string").alias("value")
    records.select(row).write.option("compression", "gzip").option("maxRecordsPerFile", records_per_file).text(folder)


def warc_records(content: bytes) -> Iterator[dict]:
    """Records of one WARC file."""
    file = opened(content)
    while line := file.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.lower()] = value.strip()
        headers, payload = split_http(file.read(int(fields.get("content-length") or 0)))
        revisit, declared = fields.get("warc-type") == "revisit", fields.get("warc-payload-digest", "").removeprefix("sha1:")
        yield {
            "record_id": fields.get("warc-record-id", "").strip("<>"), "record_type": fields.get("warc-type"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "url": fields.get("warc-target-uri"), "archived": fields.get("warc-date"), "http_headers": headers.decode("utf-8", "replace"),
            "payload": None if revisit else payload, "payload_bytes": None if revisit else len(payload),
            "payload_digest": declared, "valid": revisit or declared == digest(payload),
        }


def read_warc(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """Records of the WARC files in ``folder``, plain or gzip.

    ``valid`` says whether the payload has the digest that the record declares. A revisit has no
    payload of its own; ``refers_to`` is the identifier of the record that holds it.
    """

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        records = (r if with_payload else r | {"payload": None} for frame in frames for content in frame["content"]
                   for r in warc_records(content))
        yield from in_batches(records, WARC_RECORD)

    limit_batches(spark)
    return spark.read.format("binaryFile").load(folder).select("content").mapInPandas(parse, WARC_RECORD)


def resolve_revisits(records: DataFrame, keep: Column) -> DataFrame:
    """Give revisits the ``payload_bytes`` of the record they refer to, and ``keep`` of that record as ``original``."""
    originals = records.where(F.col("record_type") != "revisit").select(
        F.col("record_id").alias("_refers_to"), F.col("payload_bytes").alias("_bytes"), keep.alias("_original"))
    # All other records look for themselves, which spreads them over the tasks.
    wanted = F.coalesce("refers_to", "record_id") == F.col("_refers_to")
    return (records.join(originals, wanted, "left")
            .withColumn("payload_bytes", F.coalesce("payload_bytes", "_bytes"))
            .withColumn("original", F.when(F.col("refers_to").isNotNull(), F.col("_original")))
            .drop("_refers_to", "_bytes", "_original"))
