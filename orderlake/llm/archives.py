"""WARC archives in Zstandard: one frame per record, after a skippable frame that holds the dictionary.

Every task writes its pages to one archive and returns its name, so an archive
that a lost task left half-written is never read. Archives go through
pyarrow's file systems, so the folder may be any URI that these open (a local
or mounted path, HDFS, an object store) on all executors.

Pages with equal payloads are stored once: one is the response, the others are
``revisit`` records that refer to it and keep the HTTP head, so the length and
digest of the full payload stay known.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.workspace import Workspace
from orderlake.sources.raw import table_path

#: Payloads shorter than this are always stored, however often they repeat.
LEAST_REVISITED = 100
#: Magic number of the skippable frame that holds an archive's dictionary.
DICTIONARY_FRAME = 0x184D2A5D
#: Bytes of records that an archive's dictionary is trained on, and its size.
TRAINED_ON, DICTIONARY_BYTES = 1 << 20, 16 << 10
_RECORD_ID = re.compile(r"<urn:page:(-?\d+|none-[0-9a-f]+)>")


class DamagedArchive(ValueError):
    """An archive breaks the format, or a record's lengths or digests do not agree."""


def _open(folder: str) -> tuple[pafs.FileSystem, str]:
    if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", folder):
        return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", folder))
    return pafs.LocalFileSystem(), folder


def build_record(page_id: int | None, url: str | None, payload_bytes: int, payload_sha256: str, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC/1.1 record; with ``refers_to`` a revisit, whose payload is left out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {payload_bytes}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id if page_id is not None else 'none-' + uuid.uuid4().hex}>",
        "WARC-Date: 1970-01-01T00:00:00Z",
        f"WARC-Payload-Digest: sha256:{payload_sha256}",
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + quote(url, safe=":/?#[]@!$&'()*+,;=%~-._"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> dict:
    """page_id, payload_bytes, payload_digest, record_type, refers_to and payload of a record, after checking it."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = {name.lower(): value for name, _, value in (line.partition(": ") for line in lines)}
    length = int(fields.get("content-length", -1))
    block = rest[:length]
    if version != "WARC/1.1" or length < 0 or len(block) != length or rest[length:] != b"\r\n\r\n":
        raise DamagedArchive("a record's version line or content length is wrong")
    if fields.get("warc-block-digest") != "sha256:" + hashlib.sha256(block).hexdigest():
        raise DamagedArchive("a record's block does not match its digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    stated = re.search(rb"\r\nContent-Length: (\d+)", http)
    page, kind, digest = _RECORD_ID.fullmatch(fields.get("warc-record-id", "")), fields.get("warc-type"), fields.get("warc-payload-digest", "")
    if not page or not stated or not digest.startswith("sha256:") or kind not in ("response", "revisit"):
        raise DamagedArchive("a record lacks its id, type, payload length or payload digest")
    refers = _RECORD_ID.fullmatch(fields.get("warc-refers-to", ""))
    if kind == "response" and (len(payload) != int(stated[1]) or hashlib.sha256(payload).hexdigest() != digest[7:]):
        raise DamagedArchive("a payload does not match its length or digest")
    if (kind == "revisit") != bool(refers):
        raise DamagedArchive("only revisit records refer to another one, and all of them do")
    number = lambda match: int(match[1]) if match and not match[1].startswith("none") else None
    return {"page_id": number(page), "payload_bytes": int(stated[1]), "payload_digest": digest[7:], "record_type": kind, "refers_to": number(refers), "payload": payload}


def write_archive(stream, records: Iterator[bytes]) -> int:
    """Write ``records`` to an open binary stream; returns how many. Few or tiny records get no dictionary."""
    first: list[bytes] = []
    size = 0
    for record in records:
        first.append(record)
        size += len(record)
        if size >= TRAINED_ON:
            break
    dictionary = None
    if len(first) >= 16:
        try:
            dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, [r[: 32 << 10] for r in first])
        except zstandard.ZstdError:  # the samples have too little in common to train on
            dictionary = None
    if dictionary is not None:
        packed = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
        stream.write(struct.pack("<II", DICTIONARY_FRAME, len(packed)) + packed)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_checksum=True)
    count = 0
    for some in (first, records):
        for record in some:
            stream.write(compressor.compress(record))
            count += 1
    return count


def read_archive(stream, chunk: int = 1 << 20) -> Iterator[dict]:
    """The records of an archive, one at a time; raises ``DamagedArchive`` where it breaks the format."""
    data, dictionary = stream.read(8), None
    if len(data) == 8 and struct.unpack("<I", data[:4])[0] == DICTIONARY_FRAME:
        packed = stream.read(struct.unpack("<I", data[4:])[0])
        # The dictionary itself may be compressed.
        plain = zstandard.ZstdDecompressor().decompress(packed) if packed[:4] == zstandard.FRAME_HEADER else packed
        dictionary, data = zstandard.ZstdCompressionDict(plain), b""
    decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
    while data := data or stream.read(chunk):
        frame, parts = decompressor.decompressobj(), []
        try:
            while True:
                parts.append(frame.decompress(data))
                if frame.eof:
                    break
                if not (data := stream.read(chunk)):
                    raise DamagedArchive("the archive ends inside a record")
        except zstandard.ZstdError as error:
            raise DamagedArchive(f"a frame cannot be decoded: {error}") from error
        data = frame.unused_data
        yield parse_record(b"".join(parts))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write page_id, url and html (NULL: empty) as archives under ``folder``, a path that all executors reach.

    Of pages with equal payloads of at least 100 bytes the one with the
    smallest page_id is the response, the others revisit it; pages without
    page_id are always stored in full. Returns the stored list of archives:
    path and records. Every row gives one record, also where rows repeat; a
    page_id should name one payload, as revisits refer to pages by it.
    """
    work = Workspace(pages.sparkSession, "archive-plan")
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    full = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    known = full.where((F.length("payload") >= LEAST_REVISITED) & F.col("page_id").isNotNull()).select("page_id", "digest")
    firsts = work.keep(known.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"), "repeated")
    revisits = work.keep(known.join(firsts, "digest").where("page_id != refers_to").select("page_id", "digest", "refers_to").distinct(), "revisits")
    planned = full.join(revisits, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (build_record(i, url, len(data), digest, data, first) for batch in batches for i, url, data, digest, first in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        head = next(records, None)
        if head is None:
            return
        files, base = _open(folder)
        files.create_dir(base, recursive=True)
        name = f"pages-{uuid.uuid4().hex}.warc.zst"
        with files.open_output_stream(f"{base}/{name}") as stream:
            count = write_archive(stream, (r for some in ([head], records) for r in some))
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [count]})

    return work.keep(planned.mapInArrow(write, "path string, records long"), "archives")


def read_archives(archives: DataFrame, with_payload: bool = False) -> DataFrame:
    """The records of the listed archives: page_id, payload_bytes, payload_digest, record_type, refers_to, payload if asked for."""
    schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    if with_payload:
        schema = schema.append(pa.field("payload", pa.binary()))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, expected in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                folder, _, name = path.rpartition("/")
                files, base = _open(folder)
                count, rows = 0, []
                with files.open_input_stream(f"{base}/{name}") as stream:
                    for record in read_archive(stream):
                        count += 1
                        rows.append({field: record[field] for field in schema.names})
                        if len(rows) == 500:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows = []
                if count != expected:
                    raise DamagedArchive(f"{path} has {count} records instead of {expected}")
                yield pa.RecordBatch.from_pylist(rows, schema)

    ddl = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long" + ", payload binary" * with_payload
    # One task per archive: the list itself is tiny, and without a number it would end up in a single task.
    return archives.select("path", "records").repartition(max(archives.count(), 1)).mapInArrow(read, ddl)


def archives_query(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to archives and read back."""
    folder = f"{Workspace(spark, 'archives').path}/warc"
    return read_archives(write_archives(spark.read.parquet(table_path(root, "pages")), folder))
