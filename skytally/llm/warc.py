"""Write pages to WARC archives, make the archives seekable, and read records by index.

An archive gzipped as a single stream is not splittable: one task must read it from the start.
Normalisation decompresses the stream once, writes each record as a separate gzip member, and stores
the member offsets in a sidecar index. Any task can then read any record.

Tasks stream files through PyArrow, so folders must be on a file system that it supports. Files are
renamed to their final name only once complete, and a retried task writes to the same name.
"""

import gzip
import hashlib
import itertools
import json
import posixpath
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    length,
    lit,
    md5,
    regexp_replace,
    sha2,
    struct,
    to_json,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from skytally.llm.columns import MAX_ID, annotate, named, null_to_empty
from skytally.llm.runtime import Batches, interim_steps, keep, map_batches
from skytally.llm.tables import read_pages
from skytally.llm.warc_records import (
    RESPONSE,
    gzip_members,
    build_page_record,
    parse_member,
)
from skytally.operators.joins import lookup
from skytally.sources.folders import (
    glob_paths,
    qualify_path,
    make_folder,
    new_scratch_path,
    working_folder,
)

_ARCHIVE, _INDEX = ".warc.gz", ".index.json"
_BUFFER_BYTES = 1 << 20
_UUID_GROUPS = "(.{8})(.{4})(.{4})(.{4})(.+)"

_WRITE_RESULT_SCHEMA = pa.schema(
    {"archive": pa.string(), "n_records": pa.int64(), "damage": pa.string()}
)
_INDEX_SCHEMA = "archive string, offset long, length long, record_id string, record_type string, url string"
_TEXT_FIELDS = (
    "record_id",
    "record_type",
    "refers_to",
    "url",
    "page_id",
    "payload_digest",
)
_RECORD_SCHEMA = pa.schema(
    {**dict.fromkeys(_TEXT_FIELDS, pa.string()), "payload": pa.binary()}
)


def _to_ddl(schema: pa.Schema) -> str:
    return from_arrow_schema(schema).toDDL()


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)


@contextmanager
def _create_atomically(folder: str, name: str) -> Iterator[pa.NativeFile]:
    filesystem, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=_BUFFER_BYTES
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def _ensure_empty_folder(spark: SparkSession, folder: str) -> str:
    if glob_paths(spark, folder, "*"):
        raise FileExistsError(f"{folder} is not empty")
    make_folder(spark, folder)
    return qualify_path(spark, folder)


def _write_archive(folder: str, date: str, level: int, batches: Batches) -> Batches:
    pages = (page for batch in batches for page in batch.to_pylist())
    if (first_page := next(pages, None)) is None:
        return
    name = f"pages-{TaskContext.get().partitionId():06d}{_ARCHIVE}"
    n_records = 0
    with _create_atomically(folder, name) as file, gzip.GzipFile(
        "", "wb", level, file, mtime=0
    ) as stream:
        for page in itertools.chain([first_page], pages):
            stream.write(build_page_record(page, date))
            n_records += 1
    yield pa.RecordBatch.from_pylist(
        [{"archive": name, "n_records": n_records}], _WRITE_RESULT_SCHEMA
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    date: str = "1970-01-01T00:00:00Z",
    level: int = 1,
) -> DataFrame:
    """Write one record per row to single-stream gzip files in an empty folder; return the files.

    The payload is the UTF-8 encoded `html`, or empty if null. Payloads of at least
    `min_revisit_bytes` are deduplicated: the page with the smallest `page_id` (nulls last) becomes
    a response record and the others become revisit records. A null `url` is written as
    `about:blank`, and characters not allowed in a header are percent-encoded. Duplicate rows
    produce identical records. Other columns are ignored, long pages are not truncated, and empty
    input produces no files.
    """
    spark = pages.sparkSession
    html = null_to_empty("html")
    content_hash = sha2(html, 256)
    record_hash = md5(to_json(struct("page_id", "url", content_hash.alias("content"))))
    record_id = regexp_replace(record_hash, _UUID_GROUPS, "<urn:uuid:$1-$2-$3-$4-$5>")
    columns = {
        "record_id": record_id,
        "content": content_hash,
        "payload": html.cast("binary"),
    }
    pages = pages.select("page_id", "url", *named(columns))

    rank = struct(coalesce("page_id", lit(MAX_ID)), "record_id").alias("rank")
    with interim_steps(spark) as materialize:
        candidates = pages.filter(length("payload") >= min_revisit_bytes)
        candidates = materialize(candidates.select("content", rank))
        originals = candidates.groupBy("content").agg(
            F.min("rank")["record_id"].alias("original")
        )
        with_originals = lookup(candidates, originals, ["content"]).select(
            "rank.record_id", "original"
        )
        revisits = materialize(
            with_originals.filter(col("record_id") != col("original")).distinct()
        )
        records = annotate(
            pages.drop("content"),
            revisits,
            {"record_id": col("record_id")},
            lambda revisit: {"refers_to": revisit["original"]},
        )
        write_partition = partial(
            _write_archive, _ensure_empty_folder(spark, folder), date, level
        )
        return keep(
            map_batches(records, write_partition, _to_ddl(_WRITE_RESULT_SCHEMA)).drop(
                "damage"
            )
        )


def _normalise_archive(source: str, folder: str, level: int) -> dict:
    stem = "".join(char for char in posixpath.basename(source) if char != "%")
    source_hash = hashlib.sha256(source.encode()).hexdigest()[:16]
    name = f"{stem.removesuffix(_ARCHIVE)}-{source_hash}{_ARCHIVE}"
    result = {"archive": name, "n_records": 0}
    # The index is closed last, so its presence guarantees that the archive is fully written.
    with _create_atomically(folder, name + _INDEX) as index, _create_atomically(
        folder, name
    ) as archive:
        with _open(source) as file, gzip.GzipFile(fileobj=file, mode="rb") as stream:
            try:
                for fields, member in gzip_members(stream, level):
                    entry = {
                        "archive": name,
                        "offset": archive.tell(),
                        "length": archive.write(member),
                        "record_id": fields.get("warc-record-id"),
                        "record_type": fields.get("warc-type"),
                        "url": fields.get("warc-target-uri"),
                    }
                    index.write(f"{json.dumps(entry)}\n".encode())
                    result["n_records"] += 1
            except (EOFError, ValueError, gzip.BadGzipFile, zlib.error) as error:
                result["damage"] = str(error)
    return result


def _normalise_batches(folder: str, level: int, batches: Batches) -> Batches:
    for batch in batches:
        results = [
            _normalise_archive(uri, folder, level) for uri in batch[0].to_pylist()
        ]
        yield pa.RecordBatch.from_pylist(results, _WRITE_RESULT_SCHEMA)


def normalise_archives(
    spark: SparkSession, source: str, folder: str, level: int = 3
) -> DataFrame:
    """Rewrite each `.warc.gz` under `source` to an empty folder as a seekable, indexed archive.

    Returns each new `archive` with its `n_records`. For a truncated or corrupt archive, the
    complete records before the error are kept and `damage` holds the error message. Each task
    holds one record in memory at a time.
    """
    source_files = spark.read.load(
        source, "binaryFile", pathGlobFilter=f"*{_ARCHIVE}", recursiveFileLookup=True
    ).select("_metadata.file_path")
    partitioned_files = source_files.repartitionByRange(
        max(source_files.count(), 1), "file_path"
    )
    normalise = partial(_normalise_batches, _ensure_empty_folder(spark, folder), level)
    return keep(
        map_batches(partitioned_files, normalise, _to_ddl(_WRITE_RESULT_SCHEMA))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the location, id, type and URL of each record in a normalised folder."""
    return spark.read.json(
        folder, _INDEX_SCHEMA, pathGlobFilter=f"*{_INDEX}", mode="FAILFAST"
    )


def _fetch_records(folder: str, batches: Batches) -> Batches:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    records, buffered_bytes = [], 0
    for archive, members in itertools.groupby(entries, lambda entry: entry["archive"]):
        with _open(f"{folder}/{archive}") as file:
            for member in members:
                records.append(
                    parse_member(file.read_at(member["length"], member["offset"]))
                )
                buffered_bytes += member["length"] + len(records[-1]["payload"])
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Read the records referenced by the given `read_index` rows. No other bytes are read."""
    fetch = partial(_fetch_records, qualify_path(index.sparkSession, folder))
    records = map_batches(
        index.select("archive", "offset", "length"), fetch, _to_ddl(_RECORD_SCHEMA)
    )
    return records.withColumn("page_id", col("page_id").try_cast("long"))


def archive_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the pages, normalise the archives, and return metadata for the records read back."""
    output = output or new_scratch_path(spark, "archives")
    with working_folder(spark) as staging_dir:
        write_archives(read_pages(spark, data_dir), staging_dir)
        normalise_archives(spark, staging_dir, output)
    records = read_records(read_index(spark, output), output)
    payload_size = length("payload").cast("long")
    records = keep(
        records.withColumn("payload_bytes", payload_size).drop("payload", "url")
    )
    responses = records.filter(col("record_type") == RESPONSE).dropDuplicates(
        ["record_id"]
    )
    resolved = annotate(
        records,
        responses,
        {"record_id": coalesce("refers_to", "record_id")},
        lambda response: {
            "payload_bytes": response["payload_bytes"],
            "payload_digest": response["payload_digest"],
            "refers_to": when(isnotnull("refers_to"), response["page_id"]),
        },
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
