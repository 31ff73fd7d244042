"""ZIP deliveries: fetch, list members, choose the CSV member and land it.

Archives are rows of a DataFrame (``archive_id, source_url, fetched_at, http_status,
content``, or ``body_path`` for bodies that were fetched into files). Every step runs on executors with ``mapInArrow``: an archive is opened, read
and written by the task that holds its row, so no archive or member passes through the
driver, and archives are processed in parallel. A ZIP cannot be split, so one archive is
one unit of work. Members are inflated as streams, so they may be of any size.

Outcome rows never fail the job: failed fetches, unreadable or encrypted members and
archives without a CSV member become rows with an ``error`` message.
"""

from __future__ import annotations

import hashlib
import http.client
import io
import lzma
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.session import ship_package
from paylens.sources import files

# What reading a damaged, encrypted or unsupported member can raise.
READ_ERRORS = (zipfile.BadZipFile, zlib.error, lzma.LZMAError, OSError, ValueError, EOFError, RuntimeError)
_CHUNK = 1 << 20
CSV_SUFFIX = ".csv"
_OUT_ROWS = 256


def spread(df: DataFrame, key: str = "archive_id") -> DataFrame:
    """``df`` over at least the cluster's default parallelism, hashed on a unique ``key``.

    A small archive table often arrives as one file and one partition, which would put
    every archive in one task. Inputs that already have enough partitions are returned
    unchanged, so large inputs pay no extra shuffle. Hashing on the key (rather than
    round robin) keeps the placement deterministic for retried tasks without sorting
    rows that carry whole archives.
    """
    spark = df.sparkSession
    target = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, key)
    return df


def is_fetched(status, content) -> bool:
    """An archive counts as fetched when it has content and status 200 or none (file://)."""
    return content is not None and (status is None or status == 200)


def choose_member(names: list[str]) -> int | None:
    """Index of the first member, in archive order, whose name ends in lower-case ``.csv``."""
    for i, name in enumerate(names):
        if name.endswith(CSV_SUFFIX):
            return i
    return None


def with_bodies(archives: DataFrame) -> DataFrame:
    """(archive_id, http_status, content), where ``content`` is the archive's bytes or, if the
    rows come from :func:`fetch`, the path of the file that holds them."""
    return archives.select("archive_id", "http_status", F.col("body_path" if "body_path" in archives.columns else "content").alias("content"))


def open_archive(status, content: bytes | str | None) -> tuple[zipfile.ZipFile | None, str | None]:
    """(ZipFile, None) for a fetched, readable archive, else (None, error message)."""
    if content is None:
        return None, "fetch failed: no content" + (f" (HTTP {status})" if status is not None else "")
    if status is not None and status != 200:
        return None, f"fetch failed: HTTP {status}"
    try:
        return zipfile.ZipFile(_stored(content) if isinstance(content, str) else io.BytesIO(content)), None
    except READ_ERRORS as exc:
        return None, f"not a readable ZIP archive: {exc}"


def _stored(path: str):
    fs, path = files.filesystem(path)
    return fs.open_input_file(path)


def chosen_info(zf: zipfile.ZipFile) -> zipfile.ZipInfo | None:
    """The archive's chosen CSV member."""
    infos = zf.infolist()
    at = choose_member([i.filename for i in infos])
    return None if at is None else infos[at]


def member_chunks(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> Iterator[bytes]:
    """The member's bytes; the last chunk comes after its checksum was compared."""
    with zf.open(info) as stream:
        while chunk := stream.read(_CHUNK):
            yield chunk


def member_error(zf: zipfile.ZipFile, info: zipfile.ZipInfo) -> str | None:
    """Why the member cannot be read to its end, or None."""
    try:
        for _ in member_chunks(zf, info):
            pass
    except READ_ERRORS as exc:
        return f"cannot read member: {exc}"
    return None


# --- member listing ----------------------------------------------------------------

MEMBER_LISTING_SCHEMA = "archive_id bigint, position int, member string, n_bytes bigint, chosen boolean"


def _list_members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out: dict[str, list] = {"archive_id": [], "position": [], "member": [], "n_bytes": [], "chosen": []}
    for batch in batches:
        cols = batch.to_pydict()
        for aid, status, content in zip(cols["archive_id"], cols["http_status"], cols["content"]):
            if not is_fetched(status, content):
                continue
            zf, err = open_archive(status, content)
            if zf is None:
                continue
            infos = zf.infolist()
            chosen = choose_member([i.filename for i in infos])
            for pos, info in enumerate(infos):
                out["archive_id"].append(aid)
                out["position"].append(pos + 1)
                out["member"].append(info.filename)
                out["n_bytes"].append(info.file_size)
                out["chosen"].append(pos == chosen)
            if len(out["archive_id"]) >= _OUT_ROWS:
                yield pa.RecordBatch.from_pydict(out, schema=_listing_arrow)
                out = {k: [] for k in out}
    if out["archive_id"]:
        yield pa.RecordBatch.from_pydict(out, schema=_listing_arrow)


_listing_arrow = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("position", pa.int32()),
        ("member", pa.string()),
        ("n_bytes", pa.int64()),
        ("chosen", pa.bool_()),
    ]
)


def list_members(archives: DataFrame) -> DataFrame:
    """One row per member entry of every fetched, readable archive, in archive order."""
    ship_package(archives.sparkSession)
    src = spread(with_bodies(archives))
    return src.mapInArrow(_list_members, MEMBER_LISTING_SCHEMA)


# --- extract and land --------------------------------------------------------------

LANDING_SCHEMA = "archive_id bigint, ok boolean, member string, n_bytes bigint, landed_path string, error string"
_landing_arrow = pa.schema(
    [
        ("archive_id", pa.int64()),
        ("ok", pa.bool_()),
        ("member", pa.string()),
        ("n_bytes", pa.int64()),
        ("landed_path", pa.string()),
        ("error", pa.string()),
    ]
)


def landed_name(archive_id: int) -> str:
    """File name of an archive's landed member: derived from the archive id only."""
    return f"archive-{int(archive_id)}.csv"


def _land(landing: str, overwrite: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = files.filesystem(landing)
        fs.create_dir(base, recursive=True)
        out: dict[str, list] = {k: [] for k in _landing_arrow.names}
        for batch in batches:
            cols = batch.to_pydict()
            for aid, status, content in zip(cols["archive_id"], cols["http_status"], cols["content"]):
                row = _land_one(fs, base, landing, aid, status, content, overwrite)
                for k, v in zip(_landing_arrow.names, row):
                    out[k].append(v)
                if len(out["archive_id"]) >= _OUT_ROWS:
                    yield pa.RecordBatch.from_pydict(out, schema=_landing_arrow)
                    out = {k: [] for k in out}
        if out["archive_id"]:
            yield pa.RecordBatch.from_pydict(out, schema=_landing_arrow)

    return run


def _land_one(fs, base, landing, aid, status, content, overwrite):
    zf, err = open_archive(status, content)
    if zf is None:
        return aid, False, None, None, None, err
    info = chosen_info(zf)
    if info is None:
        return aid, False, None, None, None, "no member ending in .csv"
    name = landed_name(aid)
    target, written = f"{base}/{name}", f"{base}/.{name}.{uuid.uuid4().hex}.tmp"
    digest, size = hashlib.sha256(), 0
    try:
        with fs.open_output_stream(written, compression=None) as out:
            for chunk in member_chunks(zf, info):
                out.write(chunk)
                digest.update(chunk)
                size += len(chunk)
    except READ_ERRORS as exc:
        fs.delete_file(written)
        return aid, False, info.filename, None, None, f"cannot read member: {exc}"
    existing = files.sha256_if_exists(fs, target)
    if existing is None or (existing != digest.hexdigest() and overwrite):
        fs.move(written, target)
    else:
        fs.delete_file(written)
        if existing != digest.hexdigest():
            return aid, False, info.filename, None, None, "landing file exists with different content; overwrite is off"
    return aid, True, info.filename, size, f"{landing.rstrip('/')}/{name}", None


def extract_and_land(
    archives: DataFrame,
    landing: str,
    *,
    overwrite: bool = True,
) -> DataFrame:
    """Write each archive's chosen CSV member, unchanged, into ``landing``.

    Files are named from the archive id (never from the member name), written to a
    temporary name and moved into place, so a retried task leaves one whole file. Without
    ``overwrite``, an existing file with different bytes is kept and the row is an error.

    The outcome rows are written once to ``{landing}/_manifest`` and read back, so the
    side effect runs exactly once however often the result is used.
    """
    ship_package(archives.sparkSession)
    src = spread(with_bodies(archives))
    outcome = src.mapInArrow(_land(landing, overwrite), LANDING_SCHEMA)
    manifest = f"{landing.rstrip('/')}/_manifest/{uuid.uuid4().hex}"
    outcome.write.mode("errorifexists").parquet(manifest)
    return archives.sparkSession.read.parquet(manifest)


# --- fetch -------------------------------------------------------------------------


def _fetch(folder: str, timeout: float, opener):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import urllib.request

        open_url = opener or (lambda url: urllib.request.urlopen(url, timeout=timeout))
        fs, base = files.filesystem(folder)
        fs.create_dir(base, recursive=True)
        for batch in batches:
            for at, url in enumerate(batch["address"].to_pylist()):
                name = f"body-{uuid.uuid4().hex}"
                status, size, error = _store_body(open_url, url, fs, f"{base}/{name}")
                stored = None if error else f"{folder.rstrip('/')}/{name}"
                answer = zip((status, stored, size, error), (pa.int32(), pa.string(), pa.int64(), pa.string()), strict=True)
                columns = [batch["row"].slice(at, 1), *(pa.array([value], kind) for value, kind in answer)]
                yield pa.RecordBatch.from_arrays(columns, ["row", "http_status", "body_path", "n_bytes", "error"])

    return run


def _store_body(open_url, url: str, fs, path: str) -> tuple[int | None, int | None, str | None]:
    """(status, bytes, None) once the whole body is at ``path``, else (status, None, error)."""
    import urllib.error

    status = None
    try:
        with open_url(url) as answer:
            status = None if url.startswith("file:") else getattr(answer, "status", None)
            if status is not None and status != 200:
                return status, None, f"HTTP {status}"
            size = 0
            try:
                with fs.open_output_stream(path, compression=None) as out:
                    while chunk := answer.read(_CHUNK):
                        out.write(chunk)
                        size += len(chunk)
                # Reading in parts, a connection that closes early looks like the end.
                if missing := getattr(answer, "length", None):
                    raise http.client.IncompleteRead(b"", missing)
            except BaseException:
                fs.delete_file(path)
                raise
            return status, size, None
    except urllib.error.HTTPError as exc:
        return exc.code, None, f"HTTP {exc.code}"
    except (http.client.HTTPException, OSError, ValueError) as exc:
        return status, None, f"fetch failed: {exc!r}"


def fetch(urls: DataFrame, folder: str, *, address: str = "source_url", timeout: float = 60.0, opener=None) -> DataFrame:
    """Fetch every row's ``address`` on executors and keep each body as a file in ``folder``.

    Returns the row's columns and http_status, body_path, n_bytes, error. Only status 200
    (or a ``file:`` URL, which has no status) keeps a body. A refused, missing or
    interrupted source gives an error. Bodies are copied as streams, so they may be of any
    size, and :func:`extract_and_land` and the other archive readers open them in place.

    The outcomes are written once to ``{folder}/_manifest`` and read back, so nothing is
    fetched again however often the result is used. A retried task fetches its rows anew,
    and only the files of its last attempt are named there.

    ``opener`` replaces ``urllib.request.urlopen`` (a callable of the URL returning a context
    manager with ``status`` and ``read(size)``), for tests and custom transports.
    """
    spark = urls.sparkSession
    ship_package(spark)
    rows = spread(urls.select(F.struct("*").alias("row"), F.col(address).alias("address")), "address")
    answers = "http_status int, body_path string, n_bytes long, error string"
    fetched = rows.mapInArrow(_fetch(folder, timeout, opener), StructType([rows.schema["row"], *StructType.fromDDL(answers)]))
    manifest = f"{folder.rstrip('/')}/_manifest/{uuid.uuid4().hex}"
    fetched.select("row.*", "http_status", "body_path", "n_bytes", "error").write.parquet(manifest)
    return spark.read.parquet(manifest)


def fetch_outcomes(fetched: DataFrame) -> DataFrame:
    """One line per fetched delivery: status, whether its body arrived, size and error."""
    return fetched.select("archive_id", "source_url", "http_status", F.col("error").isNull().alias("ok"), "n_bytes", "error")


def archives_from_files(spark, folder: str, pattern: str = "*.zip") -> DataFrame:
    """Archives already in storage as fetch-result rows (one row per file).

    ``archive_id`` is a 64-bit hash of the path, ``source_url`` the path, ``fetched_at``
    the file's modification time and ``http_status`` NULL (as for ``file:`` fetches).
    """
    raw = spark.read.format("binaryFile").option("pathGlobFilter", pattern).option("recursiveFileLookup", "true").load(folder)
    return raw.select(
        F.xxhash64("path").alias("archive_id"),
        F.col("path").alias("source_url"),
        F.col("modificationTime").alias("fetched_at"),
        F.lit(None).cast("int").alias("http_status"),
        "content",
    )


def fetch_archives(urls: DataFrame, folder: str, **fetch_options) -> DataFrame:
    """Fetch ``source_url``s into ``folder`` as archive rows (archive_id, source_url,
    fetched_at, http_status, body_path); ``archive_id`` is a 64-bit hash of the URL."""
    fetched = fetch(urls, folder, **fetch_options)
    return fetched.select(
        F.xxhash64("source_url").alias("archive_id"),
        "source_url",
        F.current_timestamp().alias("fetched_at"),
        "http_status",
        "body_path",
    )
