"""Web archives with an index: write pages as WARC records, read selected ones back.

Every task writes archives of its own and returns one index row per record:
archive, offset, length, URL and digest. The index is stored last and only
archives that it names count, so files of failed or repeated tasks do no harm.
Each record is compressed by itself and can be read without the others. To
read records, their byte ranges are sorted and neighbours are fetched together.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import urllib.parse
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pickyard.llm.common import join_counted, prepare, type_of
from pickyard.session import ensure_checkpoint_dir

#: Bytes after which a task starts a new archive.
ARCHIVE_BYTES = 256 << 20
#: Ranges at most this far apart are read together, up to READ_BYTES at once.
GAP, READ_BYTES = 64 << 10, 8 << 20

PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def storage(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a folder and the folder's path in it."""
    if path.startswith("file:"):
        path = "/" + path[5:].lstrip("/")
    return pyarrow.fs.FileSystem.from_uri(path)


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: object, url: str | None, payload: bytes, digest: str, first: object,
           date: str) -> bytes:
    """One record. A page whose payload page ``first`` has too becomes a
    revisit: its HTTP header without the payload."""
    def name(page: object) -> str:
        return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page}')}>"
    kind = "response" if first is None else "revisit"
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if first is None else b"")
    fields = [("WARC-Type", kind), ("WARC-Date", date),
              ("WARC-Record-ID", name(page_id if page_id is not None else uuid.uuid4())),
              ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:
        fields.append(("WARC-Target-URI", urllib.parse.quote(url, safe="%/:=&?~#+!$,;'@()*[]")))
    if first is not None:
        fields += [("WARC-Profile", PROFILE), ("WARC-Refers-To", name(first)),
                   ("Refers-To-Page", str(first))]
    fields += [("Content-Type", "application/http; msgtype=response"),
               ("Content-Length", str(len(block)))]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], int, bytes | None]:
    """Header fields, payload length and payload (null for a revisit) of a record."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    return fields, size, payload if fields["WARC-Type"] == "response" else None


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least_bytes: int = 0) -> None:
    """Write one record per page to WARC files in ``folder``, and their index to
    ``folder/index``.

    The payload is the HTML in UTF-8, empty for null. Of pages with the same
    payload of at least ``least_bytes`` bytes the one with the smallest id is a
    response and the others revisit it. Pages without an id can only revisit;
    rows that share the smallest id are all responses.
    """
    prepare(pages.sparkSession)
    html = F.coalesce(F.col(html_col), F.lit(""))
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"),
                        html.alias("html"), F.sha1(html.cast("binary")).alias("print"))
    repeats = (rows.filter(F.octet_length("html") >= least_bytes).groupBy("print")
                   .agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
                   .filter("n > 1").select("print", "first")).checkpoint()
    rows = join_counted(rows, repeats, "print", "left").select(
        "page_id", "url", "html",
        F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first"))
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = storage(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None or offset >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, offset = f"{uuid.uuid4()}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                payload = row["html"].encode("utf-8", "surrogatepass")
                digest = payload_digest(payload)
                data = gzip.compress(record(row["page_id"], row["url"], payload, digest,
                                            row["first"], date), 6)
                out.write(data)
                index.append({"page_id": row["page_id"], "url": row["url"], "digest": digest,
                              "archive": name, "start": offset, "length": len(data)})
                offset += len(data)
            if index:
                yield pa.RecordBatch.from_pylist(index, pa.schema([
                    batch.schema.field("page_id"), ("url", pa.string()), ("digest", pa.string()),
                    ("archive", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))
        if out:
            out.close()
    system, root = storage(folder)
    system.create_dir(root, recursive=True)
    rows.mapInArrow(write, f"page_id {type_of(rows, 'page_id')}, url string, digest string,"
                           " archive string, start long, length long"
                    ).write.parquet(f"{folder}/index")


def read_records(selected: DataFrame, folder: str) -> DataFrame:
    """The records of the ``selected`` index rows: ``page_id``, ``url``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` (the page
    that a revisit refers to) and ``html`` (null for a revisit). A payload
    that doesn't fit its digest stops the job."""
    prepare(selected.sparkSession)
    id_type = type_of(selected, "page_id")
    part = F.floor(F.col("start") / (8 * READ_BYTES))
    ranges = (selected.withColumn("part", part).repartition("archive", "part")
                      .sortWithinPartitions("archive", "start"))

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = storage(folder)
        for batch in batches:
            for run in joined_ranges(batch.to_pylist()):
                start = run[0]["start"]
                with system.open_input_file(f"{root}/{run[0]['archive']}") as file:
                    data = file.read_at(run[-1]["start"] + run[-1]["length"] - start, start)
                found = []
                for row in run:
                    at = row["start"] - start
                    fields, size, payload = parse_record(
                        gzip.decompress(data[at:at + row["length"]]))
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    if payload is not None and payload_digest(payload) != digest:
                        raise ValueError(f"damaged record at {row['start']} in {row['archive']}")
                    found.append((row["page_id"], row["url"], size, digest, fields["WARC-Type"],
                                  fields.get("Refers-To-Page"),
                                  None if payload is None else payload.decode()))
                columns = list(zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(columns[0], batch.schema.field("page_id").type),
                     pa.array(columns[1], pa.string()), pa.array(columns[2], pa.int64()),
                     *(pa.array(c, pa.string()) for c in columns[3:])],
                    ["page_id", "url", "payload_bytes", "payload_digest", "record_type",
                     "refers_to", "html"])
    return (ranges.mapInArrow(read, f"page_id {id_type}, url string, payload_bytes long,"
                              " payload_digest string, record_type string, refers_to string,"
                              " html string")
                  .withColumn("refers_to", F.col("refers_to").cast(id_type)))


def joined_ranges(rows: list[dict]) -> Iterator[list[dict]]:
    """Sorted index rows in runs that one read covers."""
    run: list[dict] = []
    for row in rows:
        if run and (row["archive"] != run[0]["archive"]
                    or row["start"] > run[-1]["start"] + run[-1]["length"] + GAP
                    or row["start"] + row["length"] > run[0]["start"] + READ_BYTES):
            yield run
            run = []
        run.append(row)
    if run:
        yield run


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to archives in the shared checkpoint folder and read them back."""
    folder = f"{ensure_checkpoint_dir(spark)}/warc-{uuid.uuid4()}"
    write_archives(spark.read.parquet(f"{sf_dir}/pages.parquet"), folder)
    return read_records(spark.read.parquet(f"{folder}/index"), folder).drop("url", "html")
