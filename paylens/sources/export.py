"""Survey rows as zipped CSV deliveries, in the format that the extract and load jobs read."""

from __future__ import annotations

import csv
import io
import uuid
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.schema import SURVEY_COLUMNS
from paylens.session import ship_package
from paylens.sources import files


def write_deliveries(df: DataFrame, folder: str, most_rows: int = 100_000) -> DataFrame:
    """Write the survey columns of ``df`` into ZIP archives of at most ``most_rows`` rows.

    Every archive holds one CSV member with a header. NULL is an empty field, and so is empty
    text; other text is kept exactly, line breaks and outer white space included.

    Returns archive rows (archive_id, http_status, body_path) for the archive readers. Rows are
    compressed as streams by the tasks that hold them. The list of archives is written
    last, to ``{folder}/_manifest``, and names only those of tasks that succeeded.
    """
    spark = df.sparkSession
    ship_package(spark)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = files.filesystem(folder)
        fs.create_dir(base, recursive=True)
        part, room = None, 0
        for batch in batches:
            while batch.num_rows:
                if not room:
                    name = f"delivery-{uuid.uuid4().hex}.zip"
                    part, room = _Delivery(fs, f"{base}/{name}"), most_rows
                part.write(batch.slice(0, room))
                taken = min(room, batch.num_rows)
                batch, room = batch.slice(taken), room - taken
                if not room:
                    part.close()
                    yield pa.RecordBatch.from_pydict({"body_path": [f"{folder.rstrip('/')}/{name}"]})
        if room:
            part.close()
            yield pa.RecordBatch.from_pydict({"body_path": [f"{folder.rstrip('/')}/{name}"]})

    manifest = f"{folder.rstrip('/')}/_manifest/{uuid.uuid4().hex}"
    df.select(*SURVEY_COLUMNS).mapInArrow(write, "body_path string").write.parquet(manifest)
    return spark.read.parquet(manifest).select(F.xxhash64("body_path").alias("archive_id"), F.lit(None).cast("int").alias("http_status"), "body_path")


class _Delivery:
    """One archive that is being written."""

    def __init__(self, fs, path: str) -> None:
        self.file = fs.open_output_stream(path, compression=None)
        self.archive = zipfile.ZipFile(self.file, "w", zipfile.ZIP_DEFLATED)
        self.member = self.archive.open("survey.csv", "w", force_zip64=True)
        self.member.write((",".join(SURVEY_COLUMNS) + "\r\n").encode())

    def write(self, rows: pa.RecordBatch) -> None:
        text = io.StringIO(newline="")
        csv.writer(text).writerows(zip(*(column.to_pylist() for column in rows.columns), strict=True))
        self.member.write(text.getvalue().encode())

    def close(self) -> None:
        self.member.close()
        self.archive.close()
        self.file.close()
