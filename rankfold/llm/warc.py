"""Web archives whose records are compressed one by one with a dictionary made from them.

An archive (``.warc.zst``) begins with a skippable Zstandard frame that holds the dictionary; every
record follows as a frame of its own, so it can be read alone once the dictionary is known.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfold.session import materialize, new_run_dir

DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that marks a dictionary
DICTIONARY_BYTES = 32 * 1024
SAMPLE_BYTES = 2 * 1024 * 1024
ARCHIVE_BYTES = 32 * 1024 * 1024  # of records before compression, which bounds a task's memory
LEAST_PAYLOAD = 100  # shorter payloads are always stored in full

READ = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def make_record(page_id, url, payload: bytes, digest: str, refers_to, date: str) -> bytes:
    """One WARC record: the page's HTTP response, or a revisit with its HTTP header alone."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    revisit = not pd.isna(refers_to)
    block = http if revisit else http + payload
    target = "".join(url.split()) if isinstance(url, str) and url.strip() else f"urn:page:{page_id}"
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <urn:page:{'' if pd.isna(page_id) else int(page_id)}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {target}",
            f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http;msgtype=response",
            f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{int(refers_to)}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict:
    """Train a dictionary on evenly spread records; too few of them serve as they are."""
    share = max(1, sum(map(len, records)) // SAMPLE_BYTES)
    sample = [x[:DICTIONARY_BYTES] for x in records[::share]]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(sample)[-DICTIONARY_BYTES:],
                                             dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def make_archive(records: list[bytes]) -> bytes:
    dictionary = make_dictionary(records)
    content = dictionary.as_bytes()
    packer = zstandard.ZstdCompressor(level=3, dict_data=dictionary)
    return b"".join([struct.pack("<II", DICTIONARY_FRAME, len(content)), content,
                     *(packer.compress(x) for x in records)])


def read_archive(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """The header fields and the block of every record of an archive."""
    magic, size = struct.unpack_from("<II", data)
    if magic != DICTIONARY_FRAME:
        raise ValueError("the archive does not begin with a dictionary")
    unpacker = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(data[8:8 + size]))
    with unpacker.stream_reader(memoryview(data)[8 + size:], read_across_frames=True) as stream:
        rest = stream.readall()
    at = 0
    while at < len(rest):
        end = rest.index(b"\r\n\r\n", at)
        head = dict(x.split(": ", 1) for x in rest[at:end].decode().split("\r\n")[1:])
        start = end + 4
        at = start + int(head["Content-Length"]) + 4
        yield head, rest[start:at - 4]


def mark_revisits(pages: DataFrame) -> DataFrame:
    """Pages with UTF-8 payload, its SHA-256, and for repeated payloads the first page's id."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    repeated = pages.select(payload.alias("payload"), "page_id").where(
        F.octet_length("payload") >= LEAST_PAYLOAD).groupBy(F.sha2("payload", 256).alias("digest")).agg(
        F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return hashed.join(repeated, "digest", "left").select(
        "page_id", "url", "payload", "digest",
        F.when(F.col("first") != F.col("page_id"), F.col("first")).alias("refers_to"))


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per page under ``folder`` (shared storage) and list the archives.

    ``pages`` has ``page_id, url, html``; other columns are not read. Null html is an empty
    payload. Of pages with equal payloads of 100 bytes or more the one with the smallest id is
    stored, the others refer to it. Returns ``path, records``. Only listed archives count: a task
    that is run again writes new files, and what the lost one left is not listed.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        target, root = fs.FileSystem.from_uri(folder)
        target.create_dir(root, recursive=True)

        def store(records: list[bytes]) -> pd.DataFrame:
            name = f"part-{uuid.uuid4().hex}.warc.zst"
            with target.open_output_stream(f"{root}/{name}") as out:
                out.write(make_archive(records))
            return pd.DataFrame({"path": [f"{folder}/{name}"], "records": [len(records)]})

        records, size = [], 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                records.append(make_record(row.page_id, row.url, row.payload, row.digest, row.refers_to, date))
                size += len(records[-1])
                if size >= ARCHIVE_BYTES:
                    yield store(records)
                    records, size = [], 0
        if records:
            yield store(records)
    written = mark_revisits(pages).mapInPandas(write, "path string, records long")
    return materialize(written, new_run_dir(pages.sparkSession, "archive-list"))


def read_archives(archives: DataFrame) -> DataFrame:
    """One row per record of the listed archives, from what the records themselves say.

    ``page_id, payload_bytes, payload_digest, record_type, refers_to``; for revisits the size is
    that of the payload they stand for.
    """
    def page(name: str | None) -> int | None:
        number = (name or "").removeprefix("<urn:page:").removesuffix(">")
        return int(number) if number else None

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (path for batch in batches for path in batch["path"]):
            source, name = fs.FileSystem.from_uri(path)
            with source.open_input_stream(name) as file:
                data = file.read()
            rows = []
            for head, block in read_archive(data):
                http, payload = block.split(b"\r\n\r\n", 1)
                size = int(http.rsplit(b"Content-Length: ", 1)[1])
                if head["WARC-Type"] == "response" and size != len(payload):
                    raise ValueError(f"{path}: a record's payload is cut off")
                rows.append((page(head["WARC-Record-ID"]), size,
                             head["WARC-Payload-Digest"].removeprefix("sha256:"), head["WARC-Type"],
                             page(head.get("WARC-Refers-To"))))
            yield pd.DataFrame(rows, columns=["page_id", "payload_bytes", "payload_digest", "record_type",
                                              "refers_to"]).astype({"page_id": "Int64", "refers_to": "Int64"})
    # The list is short but the archives are not: about one per task.
    return archives.repartition(max(1, archives.count()), "path").mapInPandas(read, READ)
