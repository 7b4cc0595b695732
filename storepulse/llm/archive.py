"""Write web pages as WARC records into ZIP packages, and read records back by their place in the package.

Packages have the layout that web archives commonly use (WACZ).  Members are stored, not
compressed: in ``archive/*.warc.gz`` each record is a gzip member of its own, and
``indexes/index.cdx`` has a line with each record's address, offset and length.  A reader
finds the members through the ZIP's central directory (or its ZIP64 form) and then reads
just the byte ranges of the records, so a package is never unpacked.  Other tools can read
the packages written here, and packages of other tools can be read.

Packages are written by the tasks to a shared folder, under names of their own.  Only
those whose task succeeded are listed, so the leftovers of a lost task are never read.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storepulse.llm.sieve import sifted
from storepulse.llm.texts import utf8
from storepulse.session import shared_dir

RECORDS, INDEX = "archive/pages.warc.gz", "indexes/index.cdx"
PACKAGE_BYTES = 32_000_000
RECORD_ID = "urn:x-page:"
UNSEEN_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
END_OF_DIRECTORY, END_OF_DIRECTORY_64, LOCATOR_64, ENTRY = b"PK\x05\x06", b"PK\x06\x06", b"PK\x06\x07", b"PK\x01\x02"
FULL_16, FULL_32 = 0xFFFF, 0xFFFFFFFF
FOUND = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"


def warc_record(page_id: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit of the page ``original`` without it."""
    known = original is not None and original != page_id
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if known else http + payload
    address = (url or "").replace("\r", "%0D").replace("\n", "%0A")  # a line break would end the header
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if known else 'response'}",
        f"WARC-Record-ID: <{RECORD_ID}{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        *([f"WARC-Target-URI: {address}"] if url is not None else []),
        *([f"WARC-Refers-To: <{RECORD_ID}{original}>", f"WARC-Profile: {UNSEEN_PAYLOAD}"] if known else []),
        f"WARC-Payload-Digest: sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    """The header lines behind the first, by name in lower case."""
    lines = [line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:]]
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def _page_number(record_id: str | None) -> int | None:
    """The page_id in a record id that ``warc_record`` gave; None for ids of other tools."""
    number = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(number) if re.fullmatch(r"-?\d+", number) else None


def read_record(data: bytes) -> tuple:
    """(page_id, url, type, refers_to, payload digest, payload bytes, payload) of a record; a revisit's payload is null.

    The payload is what follows the HTTP header, as it was sent.  A record without a
    digest gets one, and a revisit that does not say how long its payload was has null bytes.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    payload, length = rest[: int(fields["content-length"])], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        length = _fields(http).get("content-length")
    kind, digest = fields["warc-type"], fields.get("warc-payload-digest", "").rpartition(":")[2]
    known = kind == "revisit"
    size = (int(length) if length else None) if known else len(payload)
    digest = digest or (None if known else base64.b32encode(hashlib.sha1(payload).digest()).decode())
    page_id, original = _page_number(fields.get("warc-record-id")), _page_number(fields.get("warc-refers-to"))
    return page_id, fields.get("warc-target-uri"), kind, original, digest, size, None if known else payload


def index_line(url: str | None, date: str, offset: int, length: int) -> str:
    """A record's line in the index: its address with the host turned round, its time, and where it is."""
    host, slash, path = re.sub(r"\s", "%20", re.sub(r"^[a-z]+://", "", url or "")).partition("/")
    place = {"url": url, "offset": str(offset), "length": str(length), "filename": RECORDS.rpartition("/")[2]}
    return f"{','.join(reversed(host.lower().split('.')))}){slash}{path} {re.sub('[^0-9]', '', date)[:14]} {json.dumps(place)}\n"


def package(records: bytes, index: list[str]) -> bytes:
    """A package of gzipped records and the ``index_line`` of each."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as z:
        z.writestr(RECORDS, records)
        z.writestr(INDEX, "".join(sorted(index)))
    return out.getvalue()


class StoredMembers:
    """The members of a ZIP file that can be read in place: where each one's bytes start, and how many there are."""

    def __init__(self, file, size: int):
        self.file, self.places = file, {}
        start, length = self._directory(size)
        directory, at = self.read(start, length), 0
        while directory[at : at + 4] == ENTRY:
            method, packed, full, name_size, extra_size, note_size, offset = struct.unpack_from("<10xH8xIIHHH8xI", directory, at)
            name = directory[at + 46 : at + 46 + name_size].decode()
            extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
            if FULL_32 in (packed, full, offset):
                packed, offset = self._wide(extra, packed, full, offset)
            if method == zipfile.ZIP_STORED:
                self.places[name] = offset, packed
            at += 46 + name_size + extra_size + note_size

    def read(self, start: int, length: int) -> bytes:
        self.file.seek(start)
        return self.file.read(length)

    def _directory(self, size: int) -> tuple[int, int]:
        tail_at = max(0, size - 22 - FULL_16)
        tail = self.read(tail_at, size - tail_at)
        end = tail.rfind(END_OF_DIRECTORY)
        if end < 0:
            raise ValueError("this is no ZIP file: it has no end of a central directory")
        length, start = struct.unpack_from("<12xII", tail, end)
        locator = self.read(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
        if locator[:4] == LOCATOR_64:
            record = self.read(struct.unpack_from("<8xQ", locator)[0], 56)
            if record[:4] != END_OF_DIRECTORY_64:
                raise ValueError("the ZIP64 end of the central directory is not where its locator says")
            length, start = struct.unpack_from("<40xQQ", record)
        return start, length

    @staticmethod
    def _wide(extra: bytes, packed: int, full: int, offset: int) -> tuple[int, int]:
        """The sizes that did not fit into 32 bits follow in the extra field, in this order: full, packed, offset."""
        at = 0
        while at + 4 <= len(extra):
            kind, length = struct.unpack_from("<HH", extra, at)
            if kind == 1:
                wide = iter(struct.unpack_from(f"<{length // 8}Q", extra, at + 4))
                if full == FULL_32:
                    next(wide)
                packed = next(wide) if packed == FULL_32 else packed
                return packed, next(wide) if offset == FULL_32 else offset
            at += 4 + length
        raise ValueError("a ZIP64 entry lacks its sizes")

    def member(self, name: str) -> tuple[int, int]:
        """Where the bytes of a member start, behind its own header, and how many there are."""
        offset, length = self.places[name]
        name_size, extra_size = struct.unpack_from("<26xHH", self.read(offset, 30))
        return offset + 30 + name_size + extra_size, length


def read_package(file, size: int) -> Iterator[tuple]:
    """The records that the package's indexes list, in the order in which they lie there."""
    members, places = StoredMembers(file, size), []
    for name in [n for n in members.places if re.fullmatch(r"indexes/[^/]*\.cdxj?(\.gz)?", n)]:
        index = members.read(*members.member(name))
        for line in (gzip.decompress(index) if name.endswith(".gz") else index).splitlines():
            if b" {" in line:  # others are header lines
                place = json.loads(line[line.index(b" {") :])
                places.append((f"archive/{place['filename']}", int(place["offset"]), int(place["length"]), place.get("url")))
    starts = {name: members.member(name)[0] for name in {p[0] for p in places}}
    for name, offset, length, url in sorted(places, key=lambda p: p[:2]):
        page_id, address, *rest = read_record(gzip.decompress(members.read(starts[name] + offset, length)))
        yield page_id, address if url is None else url, *rest


def _uri(folder: str) -> str:
    """Hadoop writes local paths as file:/a, other readers as file:///a."""
    return folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder


def write_packages(pages: DataFrame, folder: str | None = None, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every page (page_id, url, html) as a record; return the ``path`` of each package.

    Of pages with equal html, empty ones too, that with the largest page_id is a
    response and the others refer to it.  Null html is taken for empty.  Pages
    without a page_id are responses.  Without ``folder``, packages go to the
    shared checkpoint folder.
    """
    folder = _uri(folder or shared_dir(pages.sparkSession, f"packages-{uuid.uuid4().hex}"))
    pages = pages.select("page_id", "url", F.coalesce(utf8("html"), F.lit(b"")).alias("payload")).withColumn("digest", F.sha1("payload"))
    shared_dir(pages.sparkSession)
    copies = pages.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
    copies = copies.where("n > 1").select("digest", "original").checkpoint()
    # Only pages whose html occurs again are shuffled.
    repeated, single = sifted(pages, "digest", copies)
    pages = repeated.join(copies, "digest", "left").unionByName(single.withColumn("original", F.lit(None).cast("long")))

    def write(batches):
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        records, index = io.BytesIO(), []

        def close():
            path = f"{uuid.uuid4().hex}.wacz"
            with store.open_output_stream(f"{root}/{path}") as out:
                out.write(package(records.getvalue(), index))
            records.seek(0)
            records.truncate()
            index.clear()
            return pa.RecordBatch.from_pydict({"path": [f"{folder}/{path}"]})

        for batch in batches:
            for page_id, url, payload, original in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                data = gzip.compress(warc_record(page_id, url, payload, None if page_id is None else original, date), 1, mtime=0)
                index.append(index_line(url, date, records.tell(), len(data)))
                records.write(data)
                if records.tell() >= PACKAGE_BYTES:
                    yield close()
        if index:
            yield close()

    return pages.select("page_id", "url", "payload", "original").mapInArrow(write, "path string").checkpoint()


def read_packages(packages: DataFrame, payload: bool = True) -> DataFrame:
    """Every record of the packages at ``path``; without ``payload`` that column is null."""
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("payload", pa.binary())])

    def read(batches):
        for batch in batches:
            for path in batch.column(0).to_pylist():
                store, name = fs.FileSystem.from_uri(path)
                with store.open_input_file(name) as file:
                    rows, held = [], 0
                    for row in read_package(file, file.size()):
                        rows.append(row if payload else (*row[:-1], None))
                        held += len(rows[-1][-1] or b"") + 200
                        if held > 8_000_000:
                            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                            rows, held = [], 0
                    if rows:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    return packages.select("path").mapInArrow(read, FOUND)
