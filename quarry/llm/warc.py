"""Web archives in ZIP packages: WARC records written once, read back by byte range.

A package is a ZIP file whose members are stored without further compression. Members below
``archive/`` hold WARC records, each a gzip member of its own (or plain, where the name ends
in ``.warc``). Members below ``indexes/`` hold one line per record that ends in a JSON object
with the record's ``filename``, ``offset`` and ``length``. Because members are stored, a reader
that knows the package's directory can fetch any run of records with one range read;
nothing is unpacked. Other programs write the same layout, with any number of archives and
indexes. Files are opened through Arrow's file systems, so packages may lie on
any storage that these reach, and every task needs only its own range.
"""

from __future__ import annotations

import base64
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import new_work_dir

ARCHIVE, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 8 << 20
LEAST_REVISIT_BYTES = 100

RECORDS = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("target_uri", pa.string()),
                     ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary())])


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:/") and not uri.startswith("file://"):
        uri = "file://" + uri[len("file:"):]
    return fs.FileSystem.from_uri(uri)


# Writing


def _uri(key: str | None) -> str:
    return f"<urn:record:{quote(key, safe='')}>" if key is not None else "<urn:record>"


def warc_record(key: str | None, url: str | None, payload: bytes, digest: str, revisits: str | None,
                is_revisit: bool, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, whose Content-Length tells the
    payload's size, and leaves out the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if is_revisit else 'response'}", f"WARC-Record-ID: {_uri(key)}",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha256:{digest}",
             "Content-Type: application/http; msgtype=response"]
    if url is not None:
        lines.append("WARC-Target-URI: " + quote(url, safe="!#$&'()*+,/:;=?@[]~%"))
    if is_revisit:
        lines += [f"WARC-Refers-To: {_uri(revisits)}",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    block = http if is_revisit else http + payload
    return "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def write_packages(batches: Iterable[pa.RecordBatch], folder: str, date: str,
                   package_bytes: int = PACKAGE_BYTES) -> Iterator[pa.RecordBatch]:
    """Write rows (key, url, payload, digest, first, revisit) to packages below ``folder``
    and tell each package's path. Names are new in every attempt of a task, so a task that
    runs again never touches a package that a reader may have been told of."""
    store, root = _open(folder)
    store.create_dir(root, recursive=True)
    name = package = member = None
    size, lines = 0, []

    def close() -> pa.RecordBatch:
        member.close()
        package.writestr(INDEX, "".join(lines))
        package.close()
        out.close()
        return pa.record_batch({"path": [f"{folder}/{name}"], "records": pa.array([len(lines)], pa.int64()),
                                "bytes": pa.array([size], pa.int64())})

    for batch in batches:
        for row in batch.to_pylist():
            if package is None:
                name = f"{uuid.uuid4().hex}.wacz"
                out = store.open_output_stream(f"{root}/{name}")
                package = zipfile.ZipFile(out, "w", zipfile.ZIP_STORED)
                member = package.open(ARCHIVE, "w", force_zip64=True)
                size, lines = 0, []
            squeeze = zlib.compressobj(3, zlib.DEFLATED, 31)
            record = squeeze.compress(warc_record(row["key"], row["url"], row["payload"] or b"", row["digest"],
                                                  row["first"], row["revisit"], date)) + squeeze.flush()
            member.write(record)
            place = {"offset": size, "length": len(record), "filename": ARCHIVE.rpartition("/")[2]}
            lines.append(f"{_uri(row['key'])} {date} {json.dumps(place)}\n")
            size += len(record)
            if size >= package_bytes:
                yield close()
                package = None
    if package is not None:
        yield close()


def archive_pages(pages: DataFrame, key: str, url: str, payload: Column, folder: str | None = None,
                  least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """Write one WARC record per row and return the packages: ``path``, ``records`` and
    ``bytes`` (of the archive).

    Of rows with equal payloads of at least ``least_revisit_bytes`` bytes the one with the
    smallest key becomes a response record and the others revisit it; rows that repeat that
    key too are all responses. Smaller payloads are always responses. A null payload is
    empty; a null key comes after all others. ``folder`` must be on storage that all
    executors share; by default it is a new one below ``spark.checkpoint.dir``.
    """
    spark = pages.sparkSession
    folder = folder or new_work_dir(spark, "archives")
    rows = (pages.select(F.col(key).alias("key"), F.col(url).alias("url"),
                         F.coalesce(payload.cast("binary"), F.lit(b"")).alias("payload"))
            .withColumn("digest", F.sha2("payload", 256)))
    # Only payloads that occur again: a short list of digests, which Spark may broadcast
    # once its written size shows that it is small. Otherwise it splits a hot digest.
    repeated = new_work_dir(spark, "repeated-payloads")
    (rows.where(F.length("payload") >= least_revisit_bytes).groupBy("digest")
     .agg(F.min("key").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
     .write.parquet(repeated))
    first = spark.read.parquet(repeated).withColumn("found", F.lit(True))
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = rows.join(first, "digest", "left").select(
        F.col("key").cast("string"), "url", "payload", "digest", F.col("first").cast("string"),
        (F.coalesce("found", F.lit(False)) & ~F.col("key").eqNullSafe(F.col("first"))).alias("revisit"))
    packages = new_work_dir(spark, "packages")
    (records.mapInArrow(lambda batches: write_packages(batches, folder, date), "path string, records bigint, bytes bigint")
     .write.parquet(packages))
    return spark.read.parquet(packages)


# Reading


def package_members(file: pa.NativeFile, folders: tuple[str, ...] = ("archive/", "indexes/")) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member below ``folders`` of a ZIP file lies: name to
    offset and length.

    Reads the directory at the end of the file, through its ZIP64 records where sizes or
    counts exceed the classic fields. A compressed member can't be read by range: below
    ``folders`` it is an error, elsewhere it doesn't matter.
    """
    size = file.size()
    tail_at = max(0, size - (1 << 16) - 22 - 20)
    file.seek(tail_at)
    tail = file.read(size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("not a ZIP file: no end of central directory")
    entries, length, at = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20:end - 16] == b"PK\6\7":
        file.seek(struct.unpack_from("<Q", tail, end - 12)[0])
        wide = file.read(56)
        if wide[:4] != b"PK\6\6":
            raise ValueError("damaged ZIP file: no ZIP64 end of central directory")
        entries, length, at = struct.unpack_from("<QQQ", wide, 32)
    file.seek(at)
    directory, pos, found = file.read(length), 0, {}
    for _ in range(entries):
        if directory[pos:pos + 4] != b"PK\1\2":
            raise ValueError("damaged ZIP file: bad central directory entry")
        flags, method = struct.unpack_from("<HH", directory, pos + 8)
        packed, full, n_name, n_extra, n_comment = struct.unpack_from("<IIHHH", directory, pos + 20)
        header, = struct.unpack_from("<I", directory, pos + 42)
        name = directory[pos + 46:pos + 46 + n_name].decode("utf-8" if flags & 0x800 else "cp437")
        extra, stop = pos + 46 + n_name, pos + 46 + n_name + n_extra
        while extra + 4 <= stop:
            kind, n = struct.unpack_from("<HH", directory, extra)
            if kind == 1:  # ZIP64: only the fields that are full above, in this order
                wide = iter(struct.unpack_from(f"<{n // 8}Q", directory, extra + 4))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            extra += 4 + n
        pos = stop + n_comment
        if not name.startswith(folders) or name.endswith("/"):
            continue
        if method:
            raise ValueError(f"member {name} is compressed; only stored members can be read by range")
        file.seek(header)
        local = file.read(30)
        found[name] = header + 30 + sum(struct.unpack_from("<HH", local, 26)), packed
    return found


def record_runs(file: pa.NativeFile, range_bytes: int) -> list[tuple[int, int, bool]]:
    """Runs of whole records of about ``range_bytes`` that together cover every archive of a
    package: where each starts in the file, its length, and whether it is compressed.

    Indexes only tell where an archive may be cut, so records that none names are read too.
    """
    members = package_members(file)
    cuts = {name: {0} for name in members if name.startswith("archive/")}
    for name, (at, length) in members.items():
        if name in cuts:
            continue
        file.seek(at)
        index = file.read(length)
        for line in (b"".join(gunzip_all(index)) if name.endswith(".gz") else index).splitlines():
            place = json.loads(line[line.index(b"{"):]) if b"{" in line else {}
            if "offset" not in place or "filename" not in place:  # a header, or a pointer into another index
                continue
            archive = "archive/" + place["filename"].removeprefix("archive/")
            if archive not in cuts:
                raise ValueError(f"index {name} names {archive}, which the package lacks")
            cuts[archive].add(int(place["offset"]))
    runs = []
    for name, starts in cuts.items():
        (base, length), start, last = members[name], 0, 0
        for cut in [*sorted(starts), length]:
            if cut - start > range_bytes and last > start:
                runs.append((base + start, last - start, name.endswith(".gz")))
                start = last
            last = cut
        if last > start:
            runs.append((base + start, last - start, name.endswith(".gz")))
    return runs


def _ranges(batches: Iterable[pa.RecordBatch], range_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path in batch.column("path").to_pylist():
            store, name = _open(path)
            with store.open_input_file(name) as file:
                runs = record_runs(file, range_bytes)
            yield pa.record_batch({"path": pa.array([path] * len(runs), pa.string()),
                                   "start": pa.array([r[0] for r in runs], pa.int64()),
                                   "length": pa.array([r[1] for r in runs], pa.int64()),
                                   "packed": pa.array([r[2] for r in runs], pa.bool_())})


def gunzip_all(data: bytes, step: int = 1 << 14) -> Iterator[bytes]:
    """The content of each gzip member in turn.

    Data is handed over in small steps, because what follows a member's end is copied.
    """
    data, at = memoryview(data), 0
    while at < len(data):
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if at == len(data):
                raise ValueError("damaged archive: a gzip member ends early")
            part = data[at:at + step]
            parts.append(member.decompress(part))
            at += len(part) - len(member.unused_data)
        yield b"".join(parts)


def split_records(data: bytes) -> Iterator[bytes]:
    """Each WARC record of uncompressed data in turn."""
    at = 0
    while at < len(data):
        head = data.index(b"\r\n\r\n", at)
        end = head + 8 + int(_header(data[at:head].decode())["content-length"])
        yield data[at:end]
        at = end


def _header(head: str) -> dict[str, str]:
    """Header fields by lower-case name, without the first line."""
    fields = (line.partition(":") for line in head.split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def parse_record(record: bytes) -> dict:
    """A WARC record's fields; the payload is checked against its digest, if it has one.

    The payload is what follows the HTTP header, or the whole block where there is none.
    ``payload_digest`` is the SHA-256 in hex; a revisit, which has no payload, has the digest
    that it was written with. Ids that this module wrote are given as the key they were made of.
    """
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _header(head.decode())
    block, http = rest[:int(fields["content-length"])], {}
    if fields.get("content-type", "").startswith("application/http"):
        answer, _, block = block.partition(b"\r\n\r\n")
        http = _header(answer.decode("latin-1"))
    revisit, size = fields["warc-type"] == "revisit", len(block)
    name, _, stated = fields.get("warc-payload-digest", "").partition(":")
    if revisit:
        digest, size = stated or None, int(http["content-length"]) if "content-length" in http else None
    else:
        own = hashlib.sha256(block)
        digest = own.hexdigest()
        if name in ("sha1", "sha256") and "transfer-encoding" not in http:  # else it is that of the joined chunks
            real = own if name == "sha256" else hashlib.sha1(block)
            if stated.rstrip("=") not in (real.hexdigest(), base64.b32encode(real.digest()).decode().rstrip("=")):
                raise ValueError(f"damaged record {fields['warc-record-id']}")

    def key(uri: str | None) -> str | None:
        if uri is None or uri == "<urn:record>":
            return None
        return unquote(uri[len("<urn:record:"):-1]) if uri.startswith("<urn:record:") else uri.strip("<>")

    return {"record_id": key(fields["warc-record-id"]), "record_type": fields["warc-type"],
            "target_uri": fields.get("warc-target-uri"), "refers_to": key(fields.get("warc-refers-to")),
            "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else block}


def _records(batches: Iterable[pa.RecordBatch], with_payload: bool) -> Iterator[pa.RecordBatch]:
    schema = RECORDS if with_payload else RECORDS.remove(len(RECORDS) - 1)
    for batch in batches:
        for part in batch.to_pylist():
            store, name = _open(part["path"])
            with store.open_input_file(name) as file:
                file.seek(part["start"])
                data = file.read(part["length"])
            found = [parse_record(record) for record in (gunzip_all if part["packed"] else split_records)(data)]
            yield pa.RecordBatch.from_pylist(found, schema=schema)


def read_archives(packages: DataFrame, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All records of all archives in the packages at ``path``: id, type, URI, the id that a
    revisit refers to, digest and size of the full payload, and the payload (null for revisits).

    ``bytes`` only guides how many tasks read. Packages are cut into runs of records of about ``range_bytes`` by their index; each run
    is one range read, and runs are dealt to a task for every two of them.
    """
    total = packages.agg(F.sum("bytes")).first()[0] or 0
    runs = packages.select("path").mapInArrow(lambda b: _ranges(b, range_bytes),
                                              "path string, start bigint, length bigint, packed boolean")
    columns = ("record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
               "payload_bytes bigint") + ", payload binary" * with_payload
    return runs.repartition(1 + total // (2 * range_bytes), "path", "start").mapInArrow(lambda b: _records(b, with_payload), columns)
