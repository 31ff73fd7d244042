"""Messages between groups of rows and the shards that compare them.

Rows of a group first become NumPy arrays in which equal entries are merged. A parcel takes
the part of them that falls to one shard, and the shard answers in the same way. So an entry
that very many rows share travels once per group, and no shard receives all of its rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

PARCEL = "to long, sender long, content binary"


def dealt(shards: int, sender: int, keys: np.ndarray, columns: dict[str, np.ndarray], words: np.ndarray | None = None) -> pa.Table:
    """One parcel of ``columns`` per shard that ``keys`` fall to.

    ``words`` holds as many values for each entry as its column ``length`` says.
    """
    shard = (keys % np.uint64(shards)).astype(np.int64)
    order = np.argsort(shard, kind="stable")
    edges = np.append(np.flatnonzero(changes(shard[order])), len(order))
    if words is not None:
        ends = np.cumsum(columns["length"], dtype=np.int64)
    out = []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        mine = order[a:b]
        content = {name: values[mine] for name, values in columns.items()}
        if words is not None:
            length = columns["length"][mine].astype(np.int64)
            content["words"] = words[np.repeat(ends[mine] - length, length) + counted(length)]
        out.append((int(shard[mine[0]]), sender, content))
    return parcels_of(out)


def replies(senders: np.ndarray, columns: dict[str, np.ndarray]) -> pa.Table:
    """One parcel of ``columns`` for each of the groups in ``senders``."""
    order = np.argsort(senders, kind="stable")
    edges = np.append(np.flatnonzero(changes(senders[order])), len(order))
    return parcels_of([(int(senders[order[a]]), -1, {n: v[order[a:b]] for n, v in columns.items()}) for a, b in zip(edges[:-1], edges[1:], strict=True)])


def parcels_of(content: list[tuple[int, int, dict[str, np.ndarray]]]) -> pa.Table:
    """(to, sender, content): arrays one after another, each behind its name, type and size."""
    packed = [b"".join(f"{name} {v.dtype.str} {v.nbytes} ".encode() + v.tobytes() for name, v in c.items()) for _, _, c in content]
    return pa.table(
        {
            "to": pa.array([to for to, _, _ in content], pa.int64()),
            "sender": pa.array([sender for _, sender, _ in content], pa.int64()),
            "content": pa.array(packed, pa.binary()),
        }
    )


def opened(parcels: pa.Table) -> dict[str, np.ndarray]:
    """The arrays of all parcels joined, and ``sender`` for each entry of the first one."""
    parts: dict[str, list[np.ndarray]] = {}
    for sender, content in zip(parcels["sender"].to_pylist(), parcels["content"], strict=True):
        data, at, first = content.as_py(), 0, True
        while at < len(data):
            name, kind, size = (part.decode() for part in data[at : at + 60].split(b" ", 3)[:3])
            at += len(name) + len(kind) + len(size) + 3
            values = np.frombuffer(data[at : at + int(size)], kind)
            at += int(size)
            parts.setdefault(name, []).append(values)
            if first:
                parts.setdefault("sender", []).append(np.full(len(values), sender))
            first = False
    return {name: np.concatenate(values) for name, values in parts.items()}


def changes(values: np.ndarray) -> np.ndarray:
    """Whether each of the sorted ``values`` differs from the one before it."""
    out = np.ones(len(values), bool)
    out[1:] = values[1:] != values[:-1]
    return out


def counted(lengths: np.ndarray) -> np.ndarray:
    """0 to length - 1 for each length, one after another."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def find(known: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Places of ``wanted`` in the sorted ``known``, -1 where missing."""
    if not len(known):
        return np.full(len(wanted), -1)
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    return np.where(known[at] == wanted, at, -1)
