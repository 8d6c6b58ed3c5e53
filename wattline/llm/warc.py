"""Write web pages to dictionary-compressed WARC files, and read them back.

A dictionary is trained on a bounded sample of the pages and stands at the head
of every file in a skippable frame (magic 0x184D2A5D), so a file can be read on
its own.  Each record is a zstandard frame of its own, so a record can be read
by its offset.  Pages with equal payloads are stored once: the page with the
smallest ``page_id`` becomes a ``response`` record, the others ``revisit`` it.

Defined results: a null payload is an empty one; without a URL the record's own
id is its target; rows that repeat the smallest ``page_id`` of a payload are all
responses.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.batches import slices
from wattline.sources.tables import new_workspace, read_table

DICTIONARY_FRAME = 0x184D2A5D
DICTIONARY_BYTES = 64 << 10

#: The dictionary is trained on at most so many pages of at most so many characters, chosen by a hash of their id.
SAMPLE_PAGES = 500
SAMPLE_CHARS = 20_000

#: Compressed bytes of one file; a task with more writes several files.
FILE_BYTES = 512 << 20

#: ``page_id`` in record ids, which have to be URIs.
RECORD_ID = "urn:page:"

INDEX = "file string, records long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, target_uri string, payload binary"


def train_dictionary(pages: DataFrame, size: int = DICTIONARY_BYTES) -> bytes:
    """A zstandard dictionary for the pages; empty if there are too few to train one."""
    usable = pages.where(F.char_length("html").between(1, SAMPLE_CHARS))
    ids = usable.select("page_id").orderBy(F.xxhash64("page_id"), "page_id").limit(SAMPLE_PAGES)
    chosen = usable.where(F.col("page_id").isin([r.page_id for r in ids.collect()]))
    texts = [r.html.encode() for r in chosen.select("html").limit(SAMPLE_PAGES).collect()]
    try:
        return zstandard.train_dictionary(size, texts, k=200, d=8).as_bytes()
    except zstandard.ZstdError:
        return b""


def with_first_copy(pages: DataFrame, least: int = 0) -> DataFrame:
    """``pages`` with ``refers_to``: the smallest page_id with the same payload, if that is another page.

    Payloads under ``least`` bytes refer to no other page.  Copies are found among
    ids and hashes; pages are matched by their id, so a page that is everywhere
    does not gather in one task.
    """
    payload = F.coalesce("html", F.lit(""))
    keyed = pages.withColumn("_sha1", F.when(F.octet_length(payload) >= least, F.sha1(payload.cast("binary"))))
    hashes = keyed.select("_sha1", "page_id")
    firsts = hashes.groupBy("_sha1").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("_copies"))
    copies = hashes.join(firsts.where("_copies > 1").drop("_copies"), "_sha1").where("refers_to != page_id").distinct()
    return keyed.drop("refers_to").join(copies, ["page_id", "_sha1"], "left").drop("_sha1")


def record(page_id: int, url: str | None, html: str | None, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, which tells the payload's length."""
    payload = (html or "").encode()
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    own = f"{RECORD_ID}{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{own}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url else own,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{RECORD_ID}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", least: int = 0) -> DataFrame:
    """Archive the columns page_id, url and html of ``pages`` in ``folder``; return the list of files.

    Only files on that list belong to the archive; others in the folder are left
    from tasks that did not finish.
    """
    spark = pages.sparkSession
    dictionary = spark.sparkContext.broadcast(train_dictionary(pages))  # at most DICTIONARY_BYTES

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = dictionary.value
        options = {"dict_data": zstandard.ZstdCompressionDict(head)} if head else {}
        pack = zstandard.ZstdCompressor(level=3, **options).compress
        system, path = fs.FileSystem.from_uri(f"{folder}/warc")
        system.create_dir(path, recursive=True)
        out, files, counts, size = None, [], [], 0
        for batch in batches:
            for part in slices(batch, "html"):
                for row in part.to_pylist():
                    if out is None or size >= FILE_BYTES:
                        if out is not None:
                            out.close()
                        files.append(f"pages-{uuid.uuid4().hex}.warc.zst")
                        counts.append(0)
                        out, size = system.open_output_stream(f"{path}/{files[-1]}", compression=None), 0
                        if head:
                            out.write(DICTIONARY_FRAME.to_bytes(4, "little") + len(head).to_bytes(4, "little") + head)
                    frame = pack(record(row["page_id"], row["url"], row["html"], row["refers_to"], date))
                    out.write(frame)
                    size += len(frame)
                    counts[-1] += 1
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"file": files, "records": counts})

    records = with_first_copy(pages.select("page_id", "url", "html"), least).select("page_id", "url", "html", "refers_to")
    records.mapInArrow(write, INDEX).write.parquet(f"{folder}/files")
    return spark.read.parquet(f"{folder}/files")


def parse_archive(file: pa.NativeFile) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of every record of an open file, one at a time."""
    start = file.read(8)
    dictionary = None
    if int.from_bytes(start[:4], "little") == DICTIONARY_FRAME:
        dictionary = zstandard.ZstdCompressionDict(file.read(int.from_bytes(start[4:], "little")))
    else:
        file.seek(0)
    stream = zstandard.ZstdDecompressor(dict_data=dictionary).stream_reader(file, read_across_frames=True)
    data = b""
    while True:
        while (end := data.find(b"\r\n\r\n")) < 0:
            more = stream.read(1 << 16)
            if not more:
                if data:
                    raise ValueError("the archive ends inside a record")
                return
            data += more
        fields = dict(line.split(": ", 1) for line in data[:end].decode().split("\r\n")[1:])
        begin, length = end + 4, int(fields["Content-Length"])
        missing = begin + length + 4 - len(data)
        parts = [data]
        while missing > 0:
            more = stream.read(max(missing, 1 << 16))
            if not more:
                raise ValueError("the archive ends inside a record")
            parts.append(more)
            missing -= len(more)
        data = b"".join(parts)
        yield fields, data[begin : begin + length]
        data = data[begin + length + 4 :]


def read_archives(files: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """One row per archived record of the listed files.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also for
    revisits, whose ``payload`` is null.  A response whose payload does not match
    its digest raises an error.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = fs.FileSystem.from_uri(f"{folder}/warc")
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, held = [], 0
                with system.open_input_file(f"{path}/{name}") as file:
                    for fields, block in parse_archive(file):
                        http, _, payload = block.partition(b"\r\n\r\n")
                        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                        response = fields["WARC-Type"] == "response"
                        if response and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                            raise ValueError(f"damaged payload in {name}: {fields['WARC-Record-ID']}")
                        length = next(x for x in http.decode().split("\r\n") if x.startswith("Content-Length: "))
                        to_id = lambda field: int(field.strip("<>").removeprefix(RECORD_ID))
                        rows.append(
                            {
                                "page_id": to_id(fields["WARC-Record-ID"]),
                                "payload_bytes": int(length.removeprefix("Content-Length: ")),
                                "payload_digest": digest,
                                "record_type": fields["WARC-Type"],
                                "refers_to": None if response else to_id(fields["WARC-Refers-To"]),
                                "target_uri": fields["WARC-Target-URI"],
                                "payload": payload if response and payloads else None,
                            }
                        )
                        held += len(payload) if payloads else 100
                        if held > 4 << 20:
                            yield pa.RecordBatch.from_pylist(rows, SCHEMA)
                            rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, SCHEMA)

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # without a number, few tasks would get all files
    return files.select("file").repartition(tasks).mapInArrow(read, RECORDS)


SCHEMA = pa.schema(
    [
        ("page_id", pa.int64()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.int64()),
        ("target_uri", pa.string()),
        ("payload", pa.binary()),
    ]
)


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and return what each record says of its page."""
    folder = new_workspace(spark, "warc")
    files = write_archives(read_table(spark, tables_dir, "pages"), folder)
    return read_archives(files, folder, payloads=False).drop("payload", "target_uri")
