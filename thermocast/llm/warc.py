"""Web archives (WARC) with a two-level index of their captures.

Every task writes one archive of separately compressed records.  The captures are
then sorted by URL key (the host's labels in reverse, then the path), and cut into
compressed blocks of lines.  A sparse directory holds each block's first key.  A
lookup searches the directory and then a block by halves, and reads only the byte
ranges of the records that it wants.
"""

from __future__ import annotations

import base64
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import lru_cache
from string import ascii_lowercase, ascii_uppercase

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermocast.llm.tables import written

BLOCK_LINES = 3000
#: Every task holds the directory, so blocks grow when there would be more than these.
MAX_BLOCKS = 200_000
#: Tasks that read records back, at most.
MAX_TASKS = 20_000
IDENTICAL = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
GZIP = 31
BYTES_AT_ONCE = 16_000_000

CAPTURES = "url_key string, record_id long, file string, offset long, length long"
BLOCKS = "first_key string, file string, offset long, length long"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload binary"


@dataclass
class Archive:
    """Where the index blocks of a set of archives lie, by their first keys."""

    first_keys: list[str]
    places: list[tuple[str, int, int]]


def url_key(url: Column) -> Column:
    """``com,example,www)/path?query`` for a URL; an empty key for null."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise(url)
    host = F.translate(F.regexp_extract(rest, r"^[^/?#]*", 0), ascii_uppercase, ascii_lowercase)
    labels = F.array_join(F.reverse(F.split(host, r"\.")), ",")
    return F.coalesce(F.concat(labels, F.lit(")"), F.substr(rest, F.length(host) + 1)), F.lit(""))


@lru_cache(maxsize=64)
def _opened(path: str):
    """A file for reads at any place; one that is open stays so for the next reads."""
    store, name = fs.FileSystem.from_uri(path)
    return store.open_input_file(name)


def _range(path: str, offset: int, length: int) -> bytes:
    file = _opened(path)
    file.seek(offset)
    return zlib.decompress(file.read(length), GZIP)


class _Appender:
    """A new file in a folder, to which compressed members are appended."""

    def __init__(self, folder: str, suffix: str) -> None:
        store, name = fs.FileSystem.from_uri(folder)
        store.create_dir(name, recursive=True)
        # A task that is tried again writes another file, and the index names only the one that was finished.
        own = f"{uuid.uuid4().hex}{suffix}"
        self.path, self.at = f"{folder}/{own}", 0
        self.file = store.open_output_stream(f"{name}/{own}", compression=None)

    def add(self, data: bytes) -> tuple[int, int]:
        packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
        packed = packer.compress(data) + packer.flush()
        self.file.write(packed)
        self.at += len(packed)
        return self.at - len(packed), len(packed)


def record(record_id: int, page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record: a response, or without its payload a revisit of another page's."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    block = http + payload if refers_to is None else http
    # Only one response holds a payload, so its digest and page tell revisits the name of the record.
    holder = page_id if refers_to is None else refers_to
    payload_name = f"<urn:payload:{digest}:{holder}>"
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": payload_name if refers_to is None and page_id is not None else f"<urn:record:{record_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else json.dumps(url)[1:-1],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else IDENTICAL,
        "WARC-Refers-To": None if refers_to is None else payload_name,
        "X-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """What ``record`` was made from; the digest of a payload is verified."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[: int(fields["Content-Length"])]
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else None
    if payload is not None and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    target, refers_to = fields.get("WARC-Target-URI"), fields.get("WARC-Refers-To")
    return {
        "page_id": int(fields["X-Page-ID"]) if "X-Page-ID" in fields else None,
        "url": None if target is None else json.loads(f'"{target}"'),
        "record_type": fields["WARC-Type"],
        "refers_to": int(refers_to[:-1].rpartition(":")[2]) if refers_to else None,
        "payload_digest": digest,
        "payload": payload,
    }


def write_archives(pages: DataFrame, folder: str) -> Archive:
    """Writes one record for each row of ``pages`` and an index of them below ``folder``.

    ``pages`` needs page_id, url and html; other columns are ignored, and a null html is
    an empty payload.  ``folder`` must be new and within reach of all executors.  Of
    records with equal payloads, one with the largest page_id holds it and the others
    refer to it.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = pages.select(F.col("page_id").cast("long"), "url", url_key(F.col("url")).alias("url_key"), F.coalesce("html", F.lit("")).alias("html"), F.sha1(F.coalesce("html", F.lit(""))).alias("digest"))
    # Holders are found from ids and digests alone.  The pages themselves are then dealt out by
    # both, so that a payload which very many pages share does not bring these to one task.
    pages = pages.withColumn("page", F.coalesce(F.col("page_id").cast("string"), F.lit("")))  # joins pages without an id too
    ids = pages.select("digest", "page", "page_id").distinct()
    holders = ids.join(ids.groupBy("digest").agg(F.max("page_id").alias("holder")), "digest").select("digest", "page", "holder")
    # Of repeated rows that all could hold a payload, the first does.
    nth = F.row_number().over(Window.partitionBy("digest", "page").orderBy("url"))
    holds = F.col("page_id").eqNullSafe(F.col("holder")) & (nth == 1)
    records = pages.join(holders, ["digest", "page"]).select("page_id", "url", "url_key", "html", "holder", holds.alias("holds"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = None
        for batch in batches:
            out, rows = out or _Appender(f"{folder}/archives", ".warc.gz"), []
            for page in batch.itertuples():
                page_id, holder = (None if pd.isna(x) else int(x) for x in (page.page_id, page.holder))
                record_id = uuid.uuid4().int >> 65
                data = record(record_id, page_id, page.url, page.html.encode("utf-8", "surrogatepass"), None if page.holds else holder, date)
                rows.append((page.url_key, record_id, out.path, *out.add(data)))
            yield pd.DataFrame(rows, columns=["url_key", "record_id", "file", "offset", "length"])
        if out:
            out.file.close()

    captures = written(records.mapInPandas(write, CAPTURES), "captures")
    lines = max(BLOCK_LINES, -(-captures.count() // MAX_BLOCKS))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, rest = None, None
        for batch in batches:
            rest = batch if rest is None else pd.concat([rest, batch])
            while len(rest) >= lines:
                out = out or _Appender(f"{folder}/index", ".cdx.gz")
                yield _block(out, rest.iloc[:lines])
                rest = rest.iloc[lines:]
        if rest is not None and len(rest):
            out = out or _Appender(f"{folder}/index", ".cdx.gz")
            yield _block(out, rest)
        if out:
            out.file.close()

    # Equal keys may fill many blocks, so records are dealt out by their ids too.
    blocks = captures.repartitionByRange("url_key", "record_id").sortWithinPartitions("url_key", "record_id").mapInPandas(index, BLOCKS)
    # Spark compares strings by their UTF-8 bytes, which is the order of their code points and so Python's.
    directory = sorted(tuple(row) for row in blocks.collect())
    return Archive([row[0] for row in directory], [row[1:] for row in directory])


def _block(out: _Appender, captures: pd.DataFrame) -> pd.DataFrame:
    rows = captures[["url_key", "file", "offset", "length"]].values.tolist()
    return pd.DataFrame([(rows[0][0], out.path, *out.add("\n".join(map(json.dumps, rows)).encode()))], columns=["first_key", "file", "offset", "length"])


def lookup(spark: SparkSession, archive: Archive, urls: DataFrame) -> DataFrame:
    """All captures of the given URLs, read back from the archives.

    ``urls`` needs url; repeated ones count once, and null finds captures without a URL.
    Returns page_id, url, record_type, refers_to, payload_digest (base32 SHA-1) and
    payload (null for a revisit).  URLs that differ only in their scheme or in their
    host's capitals are the same.
    """
    directory = spark.sparkContext.broadcast(archive)

    def find_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = directory.value.first_keys
        for batch in batches:
            # A key may begin in the block before the first one that starts with it.
            rows = [(block, key) for key in batch["url_key"] for block in range(max(0, bisect_left(first, key) - 1), bisect_right(first, key))]
            yield pd.DataFrame(rows, columns=["block", "url_key"])

    def find_captures(wanted: pd.DataFrame) -> pd.DataFrame:
        lines = [json.loads(line) for line in _range(*directory.value.places[int(wanted["block"].iloc[0])]).splitlines()]
        keys = [line[0] for line in lines]
        found = [line[1:] for key in wanted["url_key"] for line in lines[bisect_left(keys, key) : bisect_right(keys, key)]]
        return pd.DataFrame(found, columns=["file", "offset", "length"])

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows, size = [], 0
            for place in batch.sort_values(["file", "offset"]).itertuples(index=False):
                data = _range(*place)
                rows.append(parse(data))
                size += len(data)
                if size > BYTES_AT_ONCE:
                    yield _records(rows)
                    rows, size = [], 0
            if rows:
                yield _records(rows)

    keys = urls.select(url_key(F.col("url")).alias("url_key")).distinct()
    # A block's few keys stand for many megabytes of records, so Spark must not merge tasks by the keys' size.
    tasks = min(max(1, len(archive.places)), MAX_TASKS)
    places = keys.mapInPandas(find_blocks, "block int, url_key string").repartition(tasks, "block").groupBy("block").applyInPandas(find_captures, "file string, offset long, length long")
    return places.mapInPandas(read, RECORDS)


def _records(rows: list[dict]) -> pd.DataFrame:
    found = pd.DataFrame(rows)
    return found.astype({"page_id": "Int64", "refers_to": "Int64"})
