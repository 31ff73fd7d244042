"""Fill-in-the-middle examples: a text cut in three, with its middle moved to the end.

Cuts fall between lines. A text's lines form an indexable skip list, whose express lanes
know how many lines and how many code points each step leaps over, so that a cut between
lines is found as a place in the text without adding up the lines before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.llm.word_arrays import slices
from paylens.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"


class LineList:
    """The lines of a text, each with its line break, as an indexable skip list.

    Lane 0 holds the code points of every line; a step of each further lane leaps over
    ``step`` steps of the lane below and holds their lines and code points.
    """

    def __init__(self, text: str, step: int = 8) -> None:
        widths = [len(line) + 1 for line in text.split("\n")]
        widths[-1] -= 1
        if not widths[-1]:
            widths.pop()
        self.lines = len(widths)
        self._lanes = [[(1, width) for width in widths]]
        while len(self._lanes[-1]) > step:
            below = self._lanes[-1]
            leaps = (below[i : i + step] for i in range(0, len(below), step))
            self._lanes.append([(sum(n for n, _ in leap), sum(width for _, width in leap)) for leap in leaps])
        self._step = step

    def place(self, rank: int) -> int:
        """The code points before line ``rank``, or in the whole text for ``rank = lines``."""
        at = passed = place = 0
        for lane in reversed(self._lanes):
            at *= self._step
            while at < len(lane) and passed + lane[at][0] <= rank:
                passed += lane[at][0]
                place += lane[at][1]
                at += 1
        return place


def fill_in_middle(
    docs: DataFrame,
    carry: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
) -> DataFrame:
    """(row, n_lines, form, prefix_chars, middle_chars, output) for every row of ``docs``.

    ``row`` is a struct of the columns in ``carry``, so no name can clash. Both cuts are
    drawn from all places between lines, the ends included, by a hash of ``seed`` and the
    id, so a rerun cuts alike. ``percent`` of the documents are rearranged, of these
    ``suffix_first_percent`` as ``spm`` (suffix, prefix, middle) and the others as ``psm``.
    The rest are ``plain``, as are empty texts and those that hold a marker.

    A NULL text is an empty one. Rows with the same id and number of lines are cut alike;
    rows without an id share one hash. Texts of any length are cut as a whole.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    drawn = F.array(*[F.conv(F.substring("digest", 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])
    rows = docs.select(
        F.struct(*carry).alias("row"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), digest.alias("digest")
    ).select("row", "text", drawn.alias("drawn"))
    more = StructType.fromDDL("n_lines long, form string, prefix_chars long, middle_chars long, output string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                drawn = part["drawn"].to_pylist()
                made = [_arranged(t.as_py(), *h, percent, suffix_first_percent) for t, h in zip(part["text"], drawn, strict=True)]
                columns = [pa.array(c, t) for c, t in zip(zip(*made, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part["row"], *columns], ["row", *more.names])

    types = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string()]
    return rows.mapInArrow(run, StructType([rows.schema["row"], *more]))


def restored(output: str = "output", form: str = "form") -> Column:
    """The original text, put together again from an example and its form."""
    first, second, last = F.lit(PREFIX), F.lit(SUFFIX), F.lit(MIDDLE)
    text, spm = F.col(output), F.col(form) == "spm"
    between = F.when(spm, first).otherwise(second)
    cut, end = F.position(between, text), F.position(last, text)
    head, tail = F.substring(text, F.lit(4), cut - 4), F.substring(text, cut + 3, end - cut - 3)
    middle = F.substring(text, end + 3, F.length(text))
    return F.when(F.col(form) == "plain", text).when(spm, F.concat(tail, middle, head)).otherwise(F.concat(head, middle, tail))


def _arranged(text: str, first: int, second: int, chance: int, order: int, percent: int, suffix_first_percent: int) -> tuple:
    lines = LineList(text)
    if not text or any(marker in text for marker in (PREFIX, SUFFIX, MIDDLE)) or chance % 100 >= percent:
        return lines.lines, "plain", None, None, text
    start, end = (lines.place(rank) for rank in sorted((first % (lines.lines + 1), second % (lines.lines + 1))))
    prefix, middle, suffix = text[:start], text[start:end], text[end:]
    if order % 100 < suffix_first_percent:
        return lines.lines, "spm", start, end - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return lines.lines, "psm", start, end - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"
