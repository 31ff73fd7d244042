"""Removing passages that an earlier document already holds.

Documents are split into pieces in such a way that equal passages give pieces with the same
key, wherever they stand. Pieces meet by key in reference shards. There, documents are
streamed in the order of their ids through a suffix automaton of all earlier ones, whose
matching statistics tell which passages are repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paylens.llm.parcels import PARCEL, changes, counted, dealt, find, opened, parcels_of, replies
from paylens.llm.suffix_automaton import SuffixAutomaton
from paylens.llm.word_arrays import WORDS_BY_SPACE, mix, word_hashes
from paylens.session import ship_package

_KEY_WORDS = 5
_MOST_WINDOWS = 32  # a piece's windows are marked in 32 bits
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_NO_ID = np.iinfo(np.int64).max


def without_repeated_passages(
    docs: DataFrame,
    carry: list[str],
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 13,
    group_bytes: int = 8 << 20,
    most_pieces: int = 2000,
) -> DataFrame:
    """(row, n_words, n_removed, kept, spans) for every row of ``docs``.

    ``row`` is a struct of the columns in ``carry``, so no name can clash. A passage is
    ``window`` or more consecutive words, told apart by case and divided by ASCII white
    space. Its words are removed if all of it also stands in a document with a smaller id.
    ``spans`` are the removed word ranges [start, end), ``kept`` is the rest joined by one
    space. Documents are compared as given, not as left by earlier removals.

    NULL texts have no words. Rows that share an id do not take words from each other. Rows
    without an id come after all others and take none from anyone.

    Texts are handled in groups of about ``group_bytes``, which only send what other groups
    do not know yet: a passage goes out once per group, however many documents hold it. A
    key with more than ``most_pieces`` different pieces, such as a common phrase, is divided
    further, so that no task receives all surroundings of the phrase.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.col(text_col).cast("string")
    total = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    groups = total // group_bytes + 1
    # A shard receives what eight groups send, at least once there are many groups.
    shards = max(total // (8 * group_bytes), 64)
    order = F.col(id_col).cast("long")
    rows = docs.select(
        F.pmod(F.when(order.isNull(), F.xxhash64(text)).otherwise(F.xxhash64(order)), F.lit(groups)).alias("to"),
        F.coalesce(order, F.lit(_NO_ID)).alias("id"),
        text.alias("text"),
        F.struct(*carry).alias("row"),
    )
    pieces = _Pieces(window, shards, most_pieces)
    keys = rows.groupBy("to").applyInArrow(lambda got: pieces.send_keys(got), PARCEL)
    shared = keys.groupBy("to").applyInArrow(lambda got: pieces.find_shared_keys(got), PARCEL)
    sent = rows.groupBy("to").cogroup(shared.groupBy("to")).applyInArrow(lambda docs, got: pieces.send_pieces(docs, got), PARCEL)
    known = sent.groupBy("to").applyInArrow(lambda got: pieces.find_earlier(got), PARCEL)
    more = StructType.fromDDL("n_words long, kept string, spans array<struct<start:int,end:int>>")
    result = StructType([rows.schema["row"], *more])
    found = rows.groupBy("to").cogroup(known.groupBy("to")).applyInArrow(lambda docs, got: pieces.remove(docs, got), result)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("row", "n_words", removed.alias("n_removed"), "kept", "spans")


class _Split:
    """The pieces of some texts.

    A window's key is the smallest hash among its runs of ``_KEY_WORDS`` words, so equal
    windows have equal keys. A piece is a row of consecutive windows with one key.
    """

    def __init__(self, texts: pa.ChunkedArray, window: int) -> None:
        self.window = window
        self.words, self.at = word_hashes(texts.combine_chunks(), WORDS_BY_SPACE, fold_case=False)
        count = len(self.words)
        powers = np.cumprod(np.concatenate(([np.uint64(1)], np.full(count, _BASE))))
        self._sums = np.concatenate(([np.uint64(0)], np.cumsum(self.words * powers[:-1])))
        self._back = np.cumprod(np.concatenate(([np.uint64(1)], np.full(count, _BACK))))
        width = min(_KEY_WORDS, window)
        starts = np.arange(max(count - window + 1, 0))
        runs = self.name(np.arange(max(count - width + 1, 0)), width)
        keys = runs[: len(starts)].copy()
        for shift in range(1, window - width + 1):
            np.minimum(keys, runs[shift : shift + len(starts)], out=keys)
        row = np.repeat(np.arange(len(self.at) - 1), np.diff(self.at))[: len(starts)]
        self.valid = starts + window <= self.at[row + 1]
        new = np.ones(len(starts), bool)
        new[1:] = (keys[1:] != keys[:-1]) | ~self.valid[:-1] | (row[1:] != row[:-1])
        begins = np.maximum.accumulate(np.where(new, starts, 0))
        self.first = np.flatnonzero(self.valid & ((starts - begins) % _MOST_WINDOWS == 0))
        ends = np.concatenate((self.first[1:], [len(starts)])) if len(self.first) else self.first
        valid_before = np.concatenate(([0], np.cumsum(self.valid)))
        self.windows = valid_before[ends] - valid_before[self.first]
        self.keys, self.row = keys[self.first], row[self.first]
        self.names = self.name(self.first, self.windows + window - 1)

    def name(self, start: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """A hash of the ``length`` words from ``start``, wherever they stand."""
        return mix((self._sums[start + length] - self._sums[start]) * self._back[start] + np.asarray(length).astype(np.uint64))


class _Pieces:
    """What groups of documents and reference shards tell each other."""

    def __init__(self, window: int, shards: int, most_pieces: int) -> None:
        self.window, self.shards, self.most_pieces = window, shards, most_pieces

    def send_keys(self, docs: pa.Table) -> pa.Table:
        """Each key of a group once, with its number of different pieces and of ids (1 or 2)."""
        split = _Split(docs["text"], self.window)
        ids = docs["id"].to_numpy()[split.row]
        order = np.lexsort((split.names, split.keys))
        keys, names, ids = split.keys[order], split.names[order], ids[order]
        new = changes(keys)
        starts = np.flatnonzero(new)
        if not len(starts):
            return parcels_of([])
        several = np.minimum.reduceat(ids, starts) < np.maximum.reduceat(ids, starts)
        pieces = np.add.reduceat((new | changes(names)).astype(np.int64), starts)
        return dealt(self.shards, docs["to"][0].as_py(), keys[starts], {"keys": keys[starts], "pieces": pieces.astype(np.int32), "several": several})

    def find_shared_keys(self, parcels: pa.Table) -> pa.Table:
        """Tell each group which of its keys several documents hold, and which are common."""
        got = opened(parcels)
        keys, at = np.unique(got["keys"], return_inverse=True)
        holders = np.bincount(at, 1 + got["several"], len(keys))
        common = np.bincount(at, got["pieces"], len(keys)) > self.most_pieces
        reply = holders[at] > 1
        return replies(got["sender"][reply], {"keys": got["keys"][reply], "common": common[at][reply]})

    def send_pieces(self, docs: pa.Table, parcels: pa.Table) -> pa.Table:
        """Each different piece with a shared key, and the first document of the group with it.

        Windows of common keys go out one by one, to a shard that follows from all their words.
        """
        got = opened(parcels)
        if not len(docs) or not got:
            return parcels_of([])
        split = _Split(docs["text"], self.window)
        ids = docs["id"].to_numpy()
        order = np.argsort(got["keys"])
        found = find(got["keys"][order], split.keys)
        common = (found >= 0) & got["common"][order][found]
        whole = (found >= 0) & ~common
        single = np.repeat(split.first[common], split.windows[common]) + counted(split.windows[common])
        names = np.concatenate((split.names[whole], split.name(single, self.window)))
        keys = np.concatenate((split.keys[whole], names[whole.sum() :]))
        first = np.concatenate((split.first[whole], single))
        owner = ids[np.concatenate((split.row[whole], np.repeat(split.row[common], split.windows[common])))]
        # A window that is its own key needs no words: all with its name are equal.
        length = np.concatenate((split.windows[whole] + self.window - 1, np.zeros(len(single), np.int64)))
        order = np.lexsort((owner, names))
        order = order[changes(names[order])]
        length, first = length[order], first[order]
        words = split.words[np.repeat(first, length) + counted(length)]
        columns = {"keys": keys[order], "names": names[order], "owner": owner[order], "length": length.astype(np.uint16)}
        return dealt(self.shards, docs["to"][0].as_py(), keys[order], columns, words)

    def find_earlier(self, parcels: pa.Table) -> pa.Table:
        """Tell each group, for every piece it sent, the first document that holds the piece
        and which of its windows stand in still earlier documents."""
        got = opened(parcels)
        names, at, back = np.unique(got["names"], return_index=True, return_inverse=True)
        owner = np.full(len(names), _NO_ID)
        np.minimum.at(owner, back, got["owner"])
        earlier = np.zeros(len(names), np.uint32)
        ends = np.cumsum(got["length"], dtype=np.int64)[at]
        keys, length = got["keys"][at], got["length"][at].astype(np.int64)
        order = np.lexsort((owner, keys))
        edges = np.append(np.flatnonzero(changes(keys[order])), len(order))
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a > 1:
                mine = order[a:b]
                texts = [got["words"][ends[i] - length[i] : ends[i]].tolist() for i in mine]
                earlier[mine] = self._stream(texts, owner[mine].tolist())
        return replies(got["sender"], {"names": got["names"], "owner": owner[back], "earlier": earlier[back]})

    def _stream(self, texts: list[list[int]], owners: list[int]) -> list[int]:
        """For each text, in the order of owners, a bit per window that an earlier owner has."""
        automaton, waiting, out = SuffixAutomaton(), [], []
        for i, text in enumerate(texts):
            if i and owners[i] != owners[i - 1]:
                for new in waiting:
                    automaton.add(new)
                waiting = []
            matched = automaton.matching_statistics(text)[self.window - 1 :]
            bits = sum(1 << w for w, length in enumerate(matched) if length >= self.window)
            if bits != (1 << len(matched)) - 1:
                waiting.append(text)
            out.append(bits)
        return out

    def remove(self, docs: pa.Table, parcels: pa.Table) -> pa.Table:
        """Drop the words of windows that documents with a smaller id hold."""
        split = _Split(docs["text"], self.window)
        ids, got = docs["id"].to_numpy(), opened(parcels)
        marks = np.zeros(len(split.words) + 1, np.int64)
        if got:
            order = np.argsort(got["names"])
            names, owner, earlier = (got[c][order] for c in ("names", "owner", "earlier"))
            row = np.repeat(np.arange(len(ids)), np.diff(split.at))
            single = np.flatnonzero(split.valid)
            for first, windows, name in (
                (split.first, split.windows, split.names),
                (single, np.ones(len(single), np.int64), split.name(single, self.window)),
            ):
                found = find(names, name)
                hit = found >= 0
                first, windows, found = first[hit], windows[hit], found[hit]
                mine = ids[row[first]]
                bits = np.where(mine > owner[found], np.uint32(0xFFFFFFFF), np.where(mine == owner[found], earlier[found], np.uint32(0)))
                number = counted(windows)
                repeated = (np.repeat(bits, windows) >> number.astype(np.uint32)) & 1 == 1
                start = (np.repeat(first, windows) + number)[repeated]
                np.add.at(marks, start, 1)
                np.add.at(marks, start + self.window, -1)
        gone = np.cumsum(marks)[:-1] > 0
        kept, spans = [], []
        for text, a, b in zip(docs["text"], split.at[:-1].tolist(), split.at[1:].tolist(), strict=True):
            words, mine = (text.as_py() or "").encode().split(), gone[a:b]
            turns = np.flatnonzero(np.diff(mine.astype(np.int8), prepend=0, append=0)).reshape(-1, 2).tolist()
            for start, end in reversed(turns):
                del words[start:end]
            kept.append(b" ".join(words).decode())
            spans.append([{"start": start, "end": end} for start, end in turns])
        span = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.table({"row": docs["row"], "n_words": pa.array(np.diff(split.at), pa.int64()), "kept": kept, "spans": pa.array(spans, span)})
