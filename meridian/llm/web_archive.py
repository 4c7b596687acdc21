"""Web archives: reading legacy ARC files, converting them to WARC, reading WARC.

An ARC file opens with a record that names its version and the fields of the
header lines that follow.  Every other record is one such line, whose last field
declares the length of the HTTP response after it.  The converter gives each
record what WARC asks for besides: an identifier, a timestamp, a type and
digests.  Records with equal payloads are stored once; the others become revisits
that refer to it.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meridian.session import scratch_dir

#: Field names of the header lines, by the version number in the first record.
ARC_FIELDS = {
    "1": ("url", "ip", "archived", "content_type", "length"),
    "2": ("url", "ip", "archived", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
#: Equal payloads under this many bytes are stored again instead of referred to.
MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 20_000
END_OF_RECORD = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_ARC = "url string, ip string, archived string, http_header string, payload binary"
_WARC = ("record_id string, record_type string, refers_to string, url string, date string, payload_digest string, "
         "payload_bytes long, http_header string, payload binary")
#: Records are handed to Spark in batches of about this many bytes.
_BATCH_BYTES = 8_000_000


def _open(content: bytes) -> io.BufferedIOBase:
    return gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _exactly(file, length: int) -> bytes:
    data = file.read(length)
    if len(data) != length:
        raise ValueError(f"archive ends {length - len(data)} bytes before the declared end of a record")
    return data


def arc_records(content: bytes) -> Iterator[tuple[str, str, str, str, bytes]]:
    """(url, ip, archived, http_header, payload) of every record after the first."""
    file, fields = _open(content), None
    while line := file.readline():
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        if not text:
            continue
        if fields is None:
            version = _exactly(file, int(text.rsplit(" ", 1)[1])).split(b" ", 1)[0].decode()
            fields = ARC_FIELDS[version]
            continue
        row = dict(zip(fields, text.rsplit(" ", len(fields) - 1)))  # a URL may hold spaces
        header, _, payload = _exactly(file, int(row["length"])).partition(b"\r\n\r\n")
        yield row["url"], row["ip"], row["archived"], header.decode("latin-1"), payload


def warc_records(content: bytes) -> Iterator[tuple]:
    """The columns of ``read_warc`` for every record."""
    file = _open(content)
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"no WARC record begins with {line[:40]!r}")
        head = {}
        while (line := file.readline().decode()).strip():
            name, _, value = line.partition(":")
            head[name.lower()] = value.strip()
        header, _, payload = _exactly(file, int(head["content-length"])).partition(b"\r\n\r\n")
        yield (head["warc-record-id"], head["warc-type"], head.get("warc-refers-to"), head.get("warc-target-uri"),
               head["warc-date"], head["warc-payload-digest"].removeprefix("sha256:"),
               int(head["x-payload-length"]), header.decode("latin-1"), payload)


def _read(spark: SparkSession, path: str, records, schema: str, columns: list[str]) -> DataFrame:
    """A row for each record of the archives under ``path`` with the chosen columns."""
    names = [x.split()[0] for x in schema.split(", ")]
    types = [{"string": pa.string(), "binary": pa.binary(), "long": pa.int64()}[x.split()[1]] for x in schema.split(", ")]
    used = [names.index(c) for c in columns]

    def parse(batches):
        def batch(rows):
            return pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], types[k]) for k in used], [names[k] for k in used])
        for files in batches:
            for content in files.column(0):
                rows, held = [], 0
                for row in records(content.as_py()):
                    rows.append(row)
                    held += len(row[-1])
                    if held > _BATCH_BYTES:
                        yield batch(rows)
                        rows, held = [], 0
                if rows:
                    yield batch(rows)
    kinds = dict(x.split() for x in schema.split(", "))
    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(
        parse, ", ".join(f"{c} {kinds[c]}" for c in columns))


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """url, ip, archived (yyyyMMddHHmmss), http_header and payload of every ARC record."""
    return _read(spark, path, arc_records, _ARC, [x.split()[0] for x in _ARC.split(", ")])


def read_warc(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    """The records of WARC files; ``columns`` limits what is passed on from the parser."""
    return _read(spark, path, warc_records, _WARC, columns or [x.split()[0] for x in _WARC.split(", ")])


def _record_id(*parts: Column) -> Column:
    """The same identifier for the same record on every run, in the form of a UUID."""
    x = F.sha2(F.concat_ws("\n", *parts), 256)
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *[F.substring(x, a, n) for a, n in
                                                             ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]), F.lit(">"))


def arc_to_warc(arc: DataFrame, key: Column, path: str, min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write the ARC records ``arc`` as gzipped WARC files under ``path``.

    ``key`` names a record and ranks equal payloads: the smallest one's record is
    the response, the others revisit it.  Payloads under ``min_revisit_bytes`` are
    always responses.
    """
    keyed = arc.withColumns({"_key": key, "payload_digest": F.sha2("payload", 256),
                             "payload_bytes": F.octet_length("payload").cast("long")}).withColumn(
        "record_id", _record_id(F.col("url"), F.col("archived"), F.col("_key").cast("string"), F.col("payload_digest")))
    first = keyed.filter(F.col("payload_bytes") >= min_revisit_bytes).groupBy(F.col("payload_digest").alias("_digest")).agg(
        F.min(F.struct("_key", "record_id")).alias("_first"), F.count(F.lit(1)).alias("_n")).filter("_n > 1")
    found = keyed.join(first, (F.col("payload_digest") == F.col("_digest")) & (F.col("payload_bytes") >= min_revisit_bytes), "left")
    revisit = F.coalesce(F.col("_first.record_id") != F.col("record_id"), F.lit(False))
    block = F.concat(F.col("http_header"), F.lit(END_OF_RECORD),
                     F.when(revisit, "").otherwise(F.col("payload").cast("string")))
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit("\r\n"))
    when = F.regexp_replace("archived", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z")
    record = F.concat(
        F.lit("WARC/1.1\r\n"), field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", F.col("record_id")), field("WARC-Date", when), field("WARC-Target-URI", F.col("url")),
        field("WARC-IP-Address", F.col("ip")), field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        F.when(revisit, F.concat(field("WARC-Refers-To", F.col("_first.record_id")),
                                 field("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        field("X-Payload-Length", F.col("payload_bytes").cast("string")),
        field("Content-Type", F.lit("application/http;msgtype=response")),
        field("Content-Length", F.octet_length("_block").cast("string")), F.lit("\r\n"), F.col("_block"))
    # Every record ends in two line ends, which the text writer adds as its separator.
    found.withColumn("_block", block).select(record.alias("value")).write.option("lineSep", END_OF_RECORD).option(
        "compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def converted_archives(spark: SparkSession, arc_path: str, key_header: str) -> DataFrame:
    """Convert the ARC files under ``arc_path`` to WARC and report what the WARC
    files hold: key, url, payload_bytes, payload_digest, record_type and refers_to.

    ``key_header`` is the HTTP header that numbers the responses; ``refers_to`` is
    the number of the response that a revisit refers to.
    """
    folder = f"{scratch_dir(spark, 'warc')}/archives"
    number = lambda: F.regexp_extract("http_header", rf"(?im)^{re.escape(key_header)}: *(-?\d+)\r?$", 1).try_cast("long")
    arc_to_warc(read_arc(spark, arc_path), number(), folder)
    records = read_warc(spark, folder, ["record_id", "record_type", "refers_to", "url", "payload_digest", "payload_bytes",
                                        "http_header"]).withColumn("key", number())
    named = records.filter("record_type = 'response'").select(F.col("record_id").alias("_id"), F.col("key").alias("_key")).distinct()
    return records.join(named, F.col("refers_to") == F.col("_id"), "left").select(
        "key", "url", "payload_bytes", "payload_digest", "record_type", F.col("_key").alias("refers_to"))
