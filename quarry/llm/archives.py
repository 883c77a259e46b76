"""Converting legacy ARC web archives to WARC, and reading WARC archives.

Both formats hold records one after another, each with a header that declares the record's length.
Archives are gzip files, which Spark gives to one task each, in lines from first to last; records
are put together from as many lines as they declare, so payloads may hold anything.  A task keeps
one record and one batch of lines in memory.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import write_table

BATCH_BYTES = 16 << 20

# Header fields of an ARC record, by the version that the file's first record states.
ARC_FIELDS = {
    b"1": ["url", "ip", "date", "mime", "length"],
    b"2": ["url", "ip", "date", "mime", "status", "checksum", "location", "offset", "filename", "length"],
}
ARC_COLUMNS = {"source": "string", "number": "long", "url": "string", "ip": "string", "date": "string", "mime": "string",
               "http": "binary", "payload": "binary", "digest": "string"}
WARC_COLUMNS = {"record_id": "string", "type": "string", "url": "string", "date": "string", "refers_to": "string",
                "digest": "string", "http": "binary", "payload": "binary", "intact": "boolean"}
_ARROW = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary(), "boolean": pa.bool_()}


class Archive:
    """The lines of archive files in order, with reads of a declared length."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.lines = (pair for b in batches for pair in zip(b.column(0).to_pylist(), b.column(1).to_pylist()))
        self.source, self.rest = None, b""

    def header(self) -> bytes | None:
        """The next line that is not blank, without its end; None after the last file."""
        line = self.rest
        self.rest = b""
        while not line.strip():
            found = next(self.lines, None)
            if found is None:
                return None
            self.source, line = found
        return line.rstrip(b"\r")

    def line(self) -> bytes:
        """The next line of the same file."""
        source, line = next(self.lines, (None, b""))
        if source != self.source:
            raise ValueError(f"{self.source} ends inside a record")
        return line

    def take(self, length: int) -> bytes:
        """The next ``length`` bytes."""
        parts, size = [], 0
        while size < length:
            parts.append(self.line())
            size += len(parts[-1]) + 1
        body = b"\n".join(parts)
        self.rest = body[length:]
        # A record that ends the file may lack the line end that its length includes.
        return body[:length] if len(body) >= length else body + b"\n"


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _split_http(block: bytes) -> tuple[bytes, bytes]:
    """The HTTP header with its blank line, and the payload; no header where there is none."""
    end = block.find(b"\r\n\r\n") + 4 if block.startswith(b"HTTP/") else 0
    return (block[:end], block[end:]) if end > 3 else (b"", block)


def _text(value: bytes | None) -> str | None:
    return None if value is None else value.decode("utf-8", "replace")


def arc_records(archive: Archive) -> Iterator[tuple]:
    """Records of ARC files of version 1 and 2, without the records that describe the files."""
    fields, source, number = [], None, 0
    while (header := archive.header()) is not None:
        if archive.source != source:
            source, number = archive.source, 0
            if not header.startswith(b"filedesc:"):
                raise ValueError(f"{source} does not begin with a version block")
            length = int(header.rsplit(b" ", 1)[1])
            fields = ARC_FIELDS[archive.take(length).split(b" ", 1)[0]]
            continue
        values = header.rsplit(b" ", len(fields) - 1)  # only addresses may hold blanks
        if len(values) != len(fields) or not values[-1].isdigit():
            raise ValueError(f"{source}: no record header: {header[:200]!r}")
        record = dict(zip(fields, values))
        http, payload = _split_http(archive.take(int(record["length"])))
        number += 1
        yield (source, number, *(_text(record[f]) for f in ("url", "ip", "date", "mime")), http, payload, payload_digest(payload))


def warc_records(archive: Archive) -> Iterator[tuple]:
    """Records of WARC files.  ``intact`` tells whether a payload has its declared digest; it is null
    where there is none to compare, as in revisits, whose payload is that of another record."""
    while (version := archive.header()) is not None:
        if not version.startswith(b"WARC/"):
            raise ValueError(f"{archive.source}: no record header: {version[:200]!r}")
        head = {}
        while line := archive.line().rstrip(b"\r"):
            name, _, value = line.partition(b":")
            head[name.strip().lower()] = value.strip()
        block = archive.take(int(head[b"content-length"]))
        kind, digest = _text(head.get(b"warc-type")), _text(head.get(b"warc-payload-digest"))
        http, payload = _split_http(block)
        digest = digest and digest.removeprefix("sha1:")
        if kind == "revisit":
            payload = None
        intact = None if payload is None or digest is None else payload_digest(payload) == digest
        yield (_text(head.get(b"warc-record-id")), kind,
               *(_text(head.get(f)) for f in (b"warc-target-uri", b"warc-date", b"warc-refers-to")), digest, http, payload, intact)


def _read(spark: SparkSession, path: str, columns: dict[str, str], parse: Callable[[Archive], Iterator[tuple]]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch() -> pa.RecordBatch:
            arrays = [pa.array(values, _ARROW[kind]) for values, kind in zip(zip(*rows), columns.values())]
            return pa.RecordBatch.from_arrays(arrays, names=list(columns))

        rows, size = [], 0
        for row in parse(Archive(batches)):
            rows.append(row)
            size += sum(len(value) for value in row if isinstance(value, bytes))
            if size >= BATCH_BYTES or len(rows) >= 10_000:
                yield batch()
                rows, size = [], 0
        if rows:
            yield batch()

    lines = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).option("pathGlobFilter", "*.gz").text(path)
             .select("_metadata.file_path", F.col("value").cast("binary")))
    return lines.mapInArrow(run, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzipped ARC files in the folder ``path`` and those below it.

    ``number`` counts the records of a file, ``date`` has up to 14 digits, ``http`` is the HTTP header
    as bytes and ``digest`` the base32 SHA-1 of the payload.  A folder without archives gives no rows;
    a file that breaks off or whose lengths are wrong ends the job with an error that names it.
    """
    return _read(spark, path, ARC_COLUMNS, arc_records)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """One row per record of the gzipped WARC files in the folder ``path`` and those below it; see
    :func:`warc_records`.  Broken files are errors, as in :func:`read_arc`."""
    return _read(spark, path, WARC_COLUMNS, warc_records)


def http_field(http: str, name: str) -> Column:
    """The value of a header field, in any case of its name; an empty string if it is missing."""
    return F.regexp_extract(F.col(http).cast("string"), rf"(?im)^{name}:[ \t]*(.*?)[ \t]*\r?$", 1)


def _warc_date(digits: Column) -> Column:
    """``YYYY-MM-DDThh:mm:ssZ`` from up to 14 digits; missing ones count as the earliest time."""
    full = F.concat(digits, F.substr(F.lit("00000101000000"), F.length(digits) + 1))
    return F.regexp_replace(full, r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d).*$", "$1-$2-$3T$4:$5:$6Z")


def write_warc(records: DataFrame, path: str, first_by: list[str], least_bytes: int = 0) -> None:
    """Write rows of :func:`read_arc` as gzipped WARC files into the new folder ``path``.

    Identifiers are derived from each record's file and number, so a repeated task writes the same
    ones.  Of records with an HTTP header and equal payloads of ``least_bytes`` or more, the first by
    the columns ``first_by`` becomes a response and the others revisits of it, without payload.
    Records without an HTTP header become resources.  No rows give no records.  The first copies of
    repeated payloads are stored beside the folder, as ``<path>_repeated``.
    """
    digits = F.md5(F.concat_ws(" ", "source", "number"))
    named = records.select(
        "*", F.concat(F.lit("<urn:uuid:"), F.regexp_replace(digits, "^(.{8})(.{4})(.{4})(.{4})(.{12})$", "$1-$2-$3-$4-$5"), F.lit(">")).alias("_id"),
        _warc_date(F.col("date")).alias("_date"), (F.octet_length("http") > 0).alias("_http"))
    # Stored first, the repeated digests have a known size: where they are few, Spark sends them to
    # the records, and the payloads stay where they are.
    order = F.struct(F.struct(*dict.fromkeys([*first_by, "source", "number"])).alias("order"), F.col("_id").alias("id"), "url", F.col("_date").alias("date"))
    repeated = (named.filter(F.col("_http") & (F.octet_length("payload") >= least_bytes)).groupBy("digest")
                .agg(F.min(order).alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
                .select(F.col("digest").alias("_digest"), "_first"))
    repeated = write_table(repeated, f"{path.rstrip('/')}_repeated")
    joined = named.join(repeated, F.col("_http") & (F.octet_length("payload") >= least_bytes) & (F.col("digest") == F.col("_digest")), "left")
    revisit = F.coalesce(F.col("_first.id") != F.col("_id"), F.lit(False))

    def only(condition: Column, name: str, value: Column | str) -> Column:
        return F.when(condition, F.concat(F.lit(name + ": "), value))

    block = F.when(revisit, F.col("http")).otherwise(F.concat("http", "payload"))
    head = F.concat_ws(
        "\r\n", F.lit("WARC/1.0"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").when(F.col("_http"), "response").otherwise("resource")),
        F.concat(F.lit("WARC-Record-ID: "), "_id"), F.concat(F.lit("WARC-Date: "), "_date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        only(revisit, "WARC-Profile", F.lit("http://netpreserve.org/warc/1.0/revisit/identical-payload-digest")),
        only(revisit, "WARC-Refers-To", F.col("_first.id")), only(revisit, "WARC-Refers-To-Target-URI", F.col("_first.url")),
        only(revisit, "WARC-Refers-To-Date", F.col("_first.date")),
        F.concat(F.lit("Content-Type: "), F.when(F.col("_http"), "application/http; msgtype=response").otherwise(F.col("mime"))),
        F.concat(F.lit("Content-Length: "), F.octet_length(block)), F.lit("\r\n"))
    # Every record ends with two line ends, which the writer puts after each row.
    (joined.select(F.concat(head.cast("binary"), block).cast("string").alias("value"))
     .write.mode("errorifexists").option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))


def archived_pages(spark: SparkSession, path: str, target: str, id_field: str = "X-Page-Id") -> DataFrame:
    """Convert the ARC files in ``path`` to WARC files in the new folder ``target`` and read those back.

    Returns ``(page_id, payload_bytes, payload_digest, record_type, refers_to)`` for every page.  A
    page's id is the HTTP header field ``id_field``; of equal payloads the smallest id is the
    response.  A revisit has the size of the payload that it refers to.
    """
    page = http_field("http", id_field).try_cast("long")
    write_warc(read_arc(spark, path).withColumn("page_id", page), target, ["page_id"])
    back = read_warc(spark, target)
    damaged = F.raise_error(F.concat(F.lit("damaged payload in "), F.col("record_id")))
    back = back.select(page.alias("page_id"), F.when(F.col("intact") | F.col("intact").isNull(), F.octet_length("payload").cast("long")).otherwise(damaged)
                       .alias("bytes"), "digest", "type", "record_id", "refers_to").checkpoint()
    responses = back.filter("type = 'response'").select(
        F.col("record_id").alias("refers_to"), F.col("page_id").alias("first"), F.col("bytes").alias("first_bytes"))
    return back.join(responses, "refers_to", "left").select(
        "page_id", F.coalesce("bytes", "first_bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), F.col("first").alias("refers_to"))
