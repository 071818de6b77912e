"""WARC archives of web pages: writing them, and reading them in splits.

Every record is a gzip member of its own. A page whose payload equals that of a
page with a larger id is written as a revisit of it, without the payload.
Reading splits the archives into byte ranges. A task looks in its range for the
gzip magic, and takes a place as a member only if it decompresses to a WARC
header. It then reads on member by member, and owns the records that start in
its range, also where the last one ends beyond it.

Tasks reach the archives through ``pyarrow.fs``, so the shared folder may be any
store that it knows.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isobar.llm.common import stored, table
from isobar.session import new_work_dir

MAGIC = b"\x1f\x8b\x08"
READ_BYTES = 1 << 20
SPLIT_BYTES = 32 << 20
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

ARCHIVE = "path string, n_bytes long, n_records long"
RECORD = ("page_id long, url string, record_type string, payload_bytes long, payload_digest string, "
          "refers_to long, payload binary")


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def urn_page(urn: str) -> int | None:
    number = urn.strip("<>").rpartition(":")[2]
    return int(number) if number else None


def record_member(page_id: int | None, url: str | None, payload: bytes, revisits: int | None, date: str) -> bytes:
    """One WARC record as a gzip member. A revisit keeps only the HTTP header."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if revisits is None else http
    header = [
        "WARC/1.1", f"WARC-Type: {'response' if revisits is None else 'revisit'}",
        f"WARC-Record-ID: {page_urn(page_id)}", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or '', safe='%/:?#[]@!$&()*+,;=~')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisits is not None:
        header += [f"WARC-Refers-To: {page_urn(revisits)}", f"WARC-Profile: {PROFILE}"]
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return pack.compress("\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str, date: str = UNKNOWN_DATE) -> DataFrame:
    """Write ``page_id, url, html`` as archives under ``folder`` and list them.

    A task writes one archive under a name of its own and reports it when it is
    complete. The stored list names only archives of tasks that succeeded, so
    what a lost executor leaves behind is never read. Null html is an empty
    payload. Of repeated rows of the largest page id, all are responses.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.cast("binary").alias("payload"), F.sha1(payload).alias("digest"))
    latest = pages.groupBy("digest").agg(F.max("page_id").alias("latest"), F.count(F.lit(1)).alias("n")).where("n > 1")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        path, size, n = f"{root}/pages-{uuid.uuid4().hex}.warc.gz", 0, 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for page, url, data, last in zip(batch.page_id, batch.url, batch.payload, batch.latest):
                    page, last = (None if pd.isna(x) else int(x) for x in (page, last))
                    member = record_member(page, url, data, None if last == page else last, date)
                    out.write(member)
                    size, n = size + len(member), n + 1
        yield pd.DataFrame([(path, size, n)], columns=["path", "n_bytes", "n_records"])

    return stored(pages.join(latest, "digest", "left").select("page_id", "url", "payload", "latest")
                       .mapInPandas(write, ARCHIVE), "warc-list")


class Members:
    """The gzip members of an archive from a position on."""

    def __init__(self, file, position: int):
        self.file, self.position, self.data = file, position, b""
        file.seek(position)

    def more(self) -> bool:
        data = self.file.read(READ_BYTES)
        self.data += data
        return bool(data)

    def drop(self, n: int) -> None:
        self.data, self.position = self.data[n:], self.position + n

    def is_record(self) -> bool:
        """Whether a member that starts here decompresses to a WARC header."""
        while len(self.data) < 512 and self.more():
            pass
        try:
            return zlib.decompressobj(31).decompress(self.data[:512], 8).startswith(b"WARC/")
        except zlib.error:
            return False

    def find(self, stop: int) -> bool:
        """Go to the next record that starts before ``stop``."""
        while self.position < stop:
            at = self.data.find(MAGIC)
            if at >= 0:
                self.drop(at)
                if self.position < stop and self.is_record():
                    return True
                self.drop(1)
            else:
                self.drop(max(0, len(self.data) - len(MAGIC) + 1))
                if not self.more():
                    return False
        return False

    def read(self) -> bytes:
        """The content of the member here; the position moves behind it."""
        unpack, parts = zlib.decompressobj(31), []
        while True:
            parts.append(unpack.decompress(self.data))
            self.drop(len(self.data) - len(unpack.unused_data))
            if unpack.eof:
                return b"".join(parts)
            if not self.more():
                raise EOFError(f"the archive ends within a record at {self.position}")


def records_in_range(file, start: int, stop: int) -> Iterator[bytes]:
    """The records that start within ``[start, stop)``."""
    members = Members(file, start)
    while members.find(stop):
        yield members.read()


def parse_record(record: bytes) -> tuple:
    """The columns of ``RECORD``. A revisit's payload is empty, its size and digest the original's."""
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    kind, urn = fields["WARC-Type"], urn_page(fields["WARC-Record-ID"])
    if kind == "response":
        return urn, fields["WARC-Target-URI"], kind, len(payload), payload_digest(payload), None, payload
    sizes = dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])
    return (urn, fields["WARC-Target-URI"], kind, int(sizes["Content-Length"]),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), urn_page(fields["WARC-Refers-To"]), None)


def read_archives(archives: DataFrame, folder: str, split_bytes: int = SPLIT_BYTES) -> DataFrame:
    """The records of the listed archives, ``split_bytes`` of an archive to a task."""
    splits = archives.select("path", F.explode(F.sequence(
        F.lit(0).cast("long"), F.greatest(F.col("n_bytes") - 1, F.lit(0)), F.lit(split_bytes).cast("long"))).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for path, start in zip(batch.path, batch.start):
                with store.open_input_file(path) as file:
                    rows, size = [], 0
                    for record in records_in_range(file, start, start + split_bytes):
                        rows.append(parse_record(record))
                        size += len(record)
                        if size > 4 * READ_BYTES:
                            yield frame(rows)
                            rows, size = [], 0
                    yield frame(rows)

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")]).astype(
            {"page_id": "Int64", "refers_to": "Int64"})

    return splits.repartition(max(1, splits.count())).mapInPandas(read, RECORD)


def run_archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages and read the archives back."""
    folder = new_work_dir(spark, "warc")
    if "://" not in folder:
        folder = folder.replace("file:", "file://", 1) if folder.startswith("file:") else f"file://{folder}"
    archives = write_archives(table(spark, tables_dir, "pages"), folder)
    return read_archives(archives, folder).drop("payload", "url")
