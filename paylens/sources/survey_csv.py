"""Validated parsing of survey CSV members into typed rows, with a quarantine.

Format: optional UTF-8 byte order mark; LF or CRLF line ends; a header naming the eleven
survey columns in any order (bound by name); comma separators; double-quote quoting with
doubled quotes inside. An empty field is NULL; other text is kept exactly. A data row is
valid when it has as many fields as the header and every integer field is empty or an
optional minus sign followed by ASCII digits that fit the type. Blank lines are skipped.
Fields and files may be of any length; line breaks in quotes and lone carriage returns are
text. A record with bytes that are not UTF-8 is quarantined on its own.
``line_no`` is the 1-based physical line where the row starts (the header is line 1).

Parsing runs on executors, one member per task iteration, and emits valid rows and
quarantined rows in one pass; ``split`` separates them.
"""

from __future__ import annotations

import csv
import io
import re
import sys
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import ship_package
from paylens.schema import SURVEY_COLUMNS, SURVEY_FIELDS
from paylens.sources import archives, files

_INT_RE = re.compile(r"-?[0-9]+")
_LIMITS = {"int": (-(2**31), 2**31 - 1), "bigint": (-(2**63), 2**63 - 1)}
_KINDS = {
    name: ("int" if t.simpleString() == "int" else "bigint" if t.simpleString() == "bigint" else "string")
    for name, t in SURVEY_FIELDS
}
_OUT_ROWS = 4096

PARSED_FIELDS = (
    [("kind", pa.string()), ("archive_id", pa.int64()), ("line_no", pa.int64())]
    + [
        (n, pa.int32() if _KINDS[n] == "int" else pa.int64() if _KINDS[n] == "bigint" else pa.string())
        for n in SURVEY_COLUMNS
    ]
    + [("raw_line", pa.string()), ("error", pa.string())]
)
_parsed_arrow = pa.schema(PARSED_FIELDS)
PARSED_SCHEMA = ", ".join(
    ["kind string", "archive_id bigint", "line_no bigint"]
    + [f"{n} {_KINDS[n]}" for n in SURVEY_COLUMNS]
    + ["raw_line string", "error string"]
)
VALID_COLUMNS = ("archive_id", "line_no") + SURVEY_COLUMNS
QUARANTINE_COLUMNS = ("archive_id", "line_no", "raw_line", "error")


def parse_int(text: str, kind: str) -> tuple[bool, int | None]:
    """(valid, value) of one integer field; an empty field is a valid NULL."""
    if text == "":
        return True, None
    if not _INT_RE.fullmatch(text) or len(text.lstrip("-").lstrip("0")) > 19:
        return False, None
    value = int(text.lstrip("-").lstrip("0") or "0") * (-1 if text[0] == "-" else 1)
    lo, hi = _LIMITS[kind]
    return (lo <= value <= hi), (value if lo <= value <= hi else None)


# Stands for a carriage return that ends no line, which the CSV parser would take for one.
# No decoded text can hold it.
_LONE_CR = "\udc0d"


class _Lines:
    """The lines of a stream, and those that the current record has taken so far."""

    def __init__(self, stream: BinaryIO) -> None:
        self.stream, self.count, self.record, self.invalid = stream, 0, [], False

    def __iter__(self) -> _Lines:
        return self

    def __next__(self) -> str:
        data = self.stream.readline()
        if not data:
            raise StopIteration
        if self.count == 0:
            data = data.removeprefix(b"\xef\xbb\xbf")
        try:
            line = data.decode()
        except UnicodeDecodeError:
            line, self.invalid = data.decode(errors="replace"), True
        self.count += 1
        self.record.append(line)
        end = "\r\n" if line.endswith("\r\n") else ""
        return line.removesuffix(end).replace("\r", _LONE_CR) + end

    def taken(self) -> tuple[str, bool]:
        """The record as written, without its line end, and whether it was not UTF-8."""
        raw, invalid = "".join(self.record), self.invalid
        self.record, self.invalid = [], False
        return raw.removesuffix("\n").removesuffix("\r"), invalid


def parse_member(archive_id: int, stream: BinaryIO) -> Iterator[tuple]:
    """Yield parsed tuples in ``PARSED_FIELDS`` order, reading ``stream`` line by line."""
    csv.field_size_limit(sys.maxsize)
    lines = _Lines(stream)
    reader = csv.reader(lines, delimiter=",", quotechar='"', doublequote=True, strict=False)
    header: list[str] | None = None
    positions: list[int] | None = None
    while True:
        line_no = lines.count + 1
        try:
            record = next(reader)
        except StopIteration:
            break
        except csv.Error as exc:
            yield _bad(archive_id, line_no, lines.taken()[0], f"malformed CSV: {exc}")
            continue
        raw, invalid = lines.taken()
        if not record:
            continue
        record = [field.replace(_LONE_CR, "\r") for field in record]
        if invalid:
            yield _bad(archive_id, line_no, raw, "not UTF-8 text")
            continue
        if header is None:
            header = record
            if sorted(header) == sorted(SURVEY_COLUMNS):
                positions = [header.index(c) for c in SURVEY_COLUMNS]
            continue
        if positions is None:
            yield _bad(archive_id, line_no, raw, "header does not name the eleven survey columns")
            continue
        if len(record) != len(header):
            yield _bad(archive_id, line_no, raw, f"expected {len(header)} fields, found {len(record)}")
            continue
        values: list = []
        problem = None
        for name, pos in zip(SURVEY_COLUMNS, positions):
            text_value = record[pos]
            kind = _KINDS[name]
            if kind == "string":
                values.append(None if text_value == "" else text_value)
                continue
            ok, number = parse_int(text_value, kind)
            if not ok:
                problem = f"{name} is not a valid {kind}"
                break
            values.append(number)
        if problem is not None:
            yield _bad(archive_id, line_no, raw, problem)
            continue
        yield ("row", archive_id, line_no, *values, None, None)


def _bad(archive_id, line_no, raw, error) -> tuple:
    return ("bad", archive_id, line_no, *([None] * len(SURVEY_COLUMNS)), raw, error)


def _batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= _OUT_ROWS:
            yield _to_batch(held, _parsed_arrow.names)
            held = []
    if held:
        yield _to_batch(held, _parsed_arrow.names)


def _parse_landed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive_id, uri in zip(batch["archive_id"].to_pylist(), batch["landed_path"].to_pylist(), strict=True):
            fs, path = files.filesystem(uri)
            with fs.open_input_stream(path, compression=None) as stream:
                yield from _batches(parse_member(archive_id, io.BufferedReader(stream, 1 << 20)))


def _parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (batch[name].to_pylist() for name in ("archive_id", "http_status", "content"))
        for archive_id, status, content in zip(*columns, strict=True):
            zf, _ = archives.open_archive(status, content)
            info = archives.chosen_info(zf) if zf else None
            # Read once to the end first, so that a damaged member gives no rows at all.
            if info is not None and archives.member_error(zf, info) is None:
                with zf.open(info) as stream:
                    yield from _batches(parse_member(archive_id, stream))


def _to_batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    return pa.RecordBatch.from_arrays(
        [pa.array(col, type=_parsed_arrow.field(i).type) for i, col in enumerate(columns)], names=names
    )


def parse_landed(landed: DataFrame) -> DataFrame:
    """Parse the files of a landing's successful rows (archive_id, ok, landed_path) into
    ``PARSED_SCHEMA`` rows, valid and bad. Other files of the folder are not read."""
    ship_package(landed.sparkSession)
    paths = landed.where("ok").select("archive_id", "landed_path")
    return archives.spread(paths).mapInArrow(_parse_landed, PARSED_SCHEMA)


def parse_archives(archive_rows: DataFrame) -> DataFrame:
    """Unzip each archive's chosen member and parse it in the same pass.

    Archives that fail extraction yield no rows (their outcome is reported by the extract
    job).
    """
    ship_package(archive_rows.sparkSession)
    src = archives.spread(archives.with_bodies(archive_rows))
    return src.mapInArrow(_parse_archives, PARSED_SCHEMA)


def split(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with archive_id, line_no and the eleven columns; quarantine rows)."""
    valid = parsed.where(F.col("kind") == "row").select(*VALID_COLUMNS)
    bad = parsed.where(F.col("kind") == "bad").select(*QUARANTINE_COLUMNS)
    return valid, bad
