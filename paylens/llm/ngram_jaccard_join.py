"""Near-duplicate classes: a lossless similarity join on the word shingles of texts.

Two documents link when ``100 * |intersection| >= percent * |union|`` of their sets of
``width``-word shingles; a class is everything that links reach. The join works on
distinct sets, so copies cost one row each, and narrows the sets in four steps, none of
which can lose a link:

1. A set with a partner shares at least ``percent`` of its members with it. Sets whose
   members are mostly found nowhere else leave. Half of each set, its smallest hashes,
   is enough to tell (``_sharing``).
2. The members of the remaining sets are ordered from rare to frequent. Linked sets
   share a member among the first quarter of both, so each set is tied to the smallest
   holder of every member in its quarter (``_ties``). Frequent passages come last and tie
   nothing.
3. Connected ties make blocks. A block beyond ``block_members`` is thinned by distance to
   one of its sets as long as that halves it (``_thinned``), and then joined in
   overlapping parts (``_in_parts``).
4. A prefix tree joins each block or part (``similarity_trie``).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from paylens.llm.similarity_trie import components_of_similar_sets
from paylens.llm.word_arrays import mix, shingle_sets, slices
from paylens.operators.components import connected_components
from paylens.session import checkpoint_root, ship_package


def near_duplicate_classes(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    width: int = 5,
    percent: int = 75,
    bucket_members: int = 4_000_000,
    block_members: int = 4_000_000,
) -> DataFrame:
    """(doc_id, n_shingles, component_id), one row for every row of ``docs``.

    ``component_id`` is the smallest id in the row's class. A text without words, or
    NULL, has no shingles and is a class of its own. Rows with a NULL id keep a NULL
    ``component_id`` and link to nothing. Repeated ids are judged row by row. An empty
    table gives an empty result. ``bucket_members`` and ``block_members`` bound what one
    task holds, in shingles of 8 bytes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    checkpoint_root(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    rows = docs.mapInArrow(_described(width), "id long, n_shingles long, set_id long").checkpoint()
    members = rows.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = max(members // bucket_members, spark.sparkContext.defaultParallelism)

    owners = rows.where("n_shingles > 0 and id is not null").groupBy("set_id").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n")
    )
    sharing = (
        docs.mapInArrow(_dealt(width, percent, buckets), _DEALT)
        .groupBy("bucket")
        .applyInArrow(_shared_members(buckets), _DEALT)
        .groupBy("bucket")
        .applyInArrow(_summed, "set_id long, shared long")
    )
    # The partner may be smaller, and then fewer of its members are certain to be shared.
    partner = F.ceil(F.col("n") * percent / 100)
    least = F.floor(partner * percent / 300) + 1
    kept = owners.join(sharing, "set_id").where(F.col("shared") >= least).select("id", "set_id")
    sets = docs.join(kept, "id").mapInArrow(_sets(width), "set_id long, members binary").dropDuplicates(["set_id"]).checkpoint()

    blocks = connected_components(_ties(sets, percent, bucket_members)).withColumnRenamed("node", "set_id")
    blocked = sets.join(blocks, "set_id").withColumnRenamed("component", "block")
    blocked, links = _thinned(blocked, percent, block_members)
    found = blocked.groupBy("block", "part").applyInArrow(_joined(percent), "a long, b long")
    if links is not None:
        found = connected_components(found.union(links)).toDF("a", "b")
    classes = (
        owners.join(found.withColumnRenamed("a", "set_id"), "set_id", "left")
        .select("set_id", "id", F.coalesce("b", "set_id").alias("class"))
    )
    smallest = classes.groupBy("class").agg(F.min("id").alias("component_id"))
    named = classes.join(smallest, "class").select("set_id", "component_id")
    linked = F.when(F.col("n_shingles") > 0, F.col("set_id"))
    return (
        rows.withColumn("set_id", linked)
        .join(named, "set_id", "left")
        .select(F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))
    )


def _set_id(members: np.ndarray) -> int:
    """One 64-bit name for equal sets."""
    return int(mix(mix(members).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(members))).view(np.int64)[0])


def _described(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part["text"], width)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(map(_set_id, sets), pa.int64())],
                    ["id", "n_shingles", "set_id"],
                )

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                sets = shingle_sets(part["text"], width)
                keep = [i for i, s in enumerate(sets) if len(s) and _set_id(s) == part["set_id"][i].as_py()]
                yield pa.RecordBatch.from_arrays(
                    [part["set_id"].take(pa.array(keep, pa.int64())), pa.array([sets[i].tobytes() for i in keep], pa.binary())],
                    ["set_id", "members"],
                )

    return run


# Members dealt to buckets by their hash. ``members`` and ``owners`` are packed 64-bit
# numbers. Rows with bucket < 0 carry counts that are already known: ``members`` then
# holds how many shared members each owner has.
_DEALT = "bucket int, members binary, owners binary"


def _packed(rows: list[tuple[int, bytes, bytes]]) -> pa.RecordBatch:
    bucket, members, owners = zip(*rows, strict=True) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket, pa.int32()), pa.array(members, pa.binary()), pa.array(owners, pa.binary())],
        ["bucket", "members", "owners"],
    )


def _by_bucket(members: np.ndarray, owners: np.ndarray, buckets: int) -> list[tuple[int, bytes, bytes]]:
    to = (mix(members) % np.uint64(buckets)).astype(np.int32)
    order = np.argsort(to, kind="stable")
    to, members, owners = to[order], members[order], owners[order]
    starts = np.flatnonzero(np.concatenate(([True], to[1:] != to[:-1]))) if len(to) else []
    ends = [*starts[1:], len(to)]
    return [(int(to[a]), members[a:b].tobytes(), owners[a:b].tobytes()) for a, b in zip(starts, ends, strict=False)]


def _dealt(width: int, percent: int, buckets: int):
    """Deal each distinct set's smallest hashes out to buckets.

    At most ``e`` members of a set of ``n`` are missing from a linked one. So of the
    ``e + k`` smallest hashes of either, at least ``k`` of the smaller set are shared; a
    third of the members that a link needs serves as ``k``. A member that several sets of this task hold is counted here
    and sent once, so a passage found everywhere sends one number per task.
    """

    def flush(held: dict[int, np.ndarray]) -> pa.RecordBatch:
        names = np.fromiter(held, np.int64, len(held))
        sizes = np.array([len(s) for s in held.values()], np.int64)
        members = np.concatenate(list(held.values()))
        owners = np.repeat(np.arange(len(names)), sizes)
        order = np.argsort(members, kind="stable")
        members, owners = members[order], owners[order]
        first = np.concatenate(([True], members[1:] != members[:-1]))
        alone = first & np.concatenate((first[1:], [True]))
        counts = np.bincount(owners[~alone], minlength=len(names))
        rows = [(-1 - int(names[0] % buckets), counts.astype(np.int64).tobytes(), names.tobytes())]
        # An owner of 0 stands for several sets that are counted already.
        sent = np.where(alone, names[owners], 0)[first]
        return _packed(rows + _by_bucket(members[first], sent, buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        size = 0
        for batch in batches:
            for part in slices(batch, "text"):
                for members in shingle_sets(part["text"], width):
                    n = len(members)
                    if n and (name := _set_id(members)) not in held:
                        held[name] = members[: n - -(-n * percent // 100) + n * percent // 300 + 1]
                        size += len(held[name])
                if size > 4_000_000:
                    yield flush(held)
                    held, size = {}, 0
        if held:
            yield flush(held)

    return run


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Members and owners of a bucket, ordered by member and owner, each pair once."""
    members = np.frombuffer(b"".join(table["members"].to_pylist()), np.uint64)
    owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
    order = np.lexsort((owners, members))
    members, owners = members[order], owners[order]
    new = np.concatenate(([True], (members[1:] != members[:-1]) | (owners[1:] != owners[:-1])))
    return members[new], owners[new]


def _shared_members(buckets: int):
    """How many of a bucket's members each set shares with another set, as packed set ids
    and counts that are dealt out by set, so that few rows leave however many buckets."""

    def run(table: pa.Table) -> pa.Table:
        if table["bucket"][0].as_py() < 0:
            counts = np.frombuffer(b"".join(table["members"].to_pylist()), np.int64)
            names = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
        else:
            members, owners = _unpacked(table)
            first = np.concatenate(([True], members[1:] != members[:-1]))
            alone = first & np.concatenate((first[1:], [True]))
            names, counts = np.unique(owners[~alone & (owners != 0)], return_counts=True)
        return pa.Table.from_batches([_packed(_by_bucket(names.view(np.uint64), counts, buckets))])

    return run


def _summed(table: pa.Table) -> pa.Table:
    names = np.frombuffer(b"".join(table["members"].to_pylist()), np.int64)
    counts = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
    names, at = np.unique(names, return_inverse=True)
    shared = np.bincount(at, counts, len(names)).astype(np.int64)
    return pa.table({"set_id": pa.array(names, pa.int64()), "shared": pa.array(shared, pa.int64())})


def _ties(sets: DataFrame, percent: int, bucket_members: int) -> DataFrame:
    """Edges (a, b) that connect every two sets that may link."""
    size = F.length("members") / 8
    total = sets.agg(F.sum(size)).first()[0] or 0
    buckets = int(total) // bucket_members + 1

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [np.frombuffer(m, np.uint64) for m in batch["members"].to_pylist()]
            if held:
                owners = np.repeat(batch["set_id"].to_numpy(), [len(m) for m in held])
                yield _packed(_by_bucket(np.concatenate(held), owners, buckets))

    def hubs(table: pa.Table) -> pa.Table:
        """Per set: how many members have ``holders`` holders of which ``hub`` is the first."""
        members, owners = _unpacked(table)
        first = np.flatnonzero(np.concatenate(([True], members[1:] != members[:-1])))
        holders = np.diff(np.append(first, len(members)))
        hub = np.repeat(owners[first], holders)
        # Powers of two are order enough and leave few rows for a group of near copies.
        holders = np.repeat(np.frexp(holders - 1)[1], holders)
        shared = holders > 0
        keys = pa.table({"set_id": owners[shared], "holders": holders[shared], "hub": hub[shared]})
        return keys.group_by(["set_id", "holders", "hub"]).aggregate([([], "count_all")]).rename_columns(
            ["set_id", "holders", "hub", "members"]
        )

    shared = (
        sets.mapInArrow(deal, _DEALT)
        .groupBy("bucket")
        .applyInArrow(hubs, "set_id long, holders int, hub long, members long")
        .groupBy("set_id", "holders", "hub")
        .agg(F.sum("members").alias("members"))
        .join(sets.select("set_id", size.cast("long").alias("n")), "set_id")
    )
    # Members with equal holders and hub enter the rare quarter together.
    order = Window.partitionBy("set_id").orderBy("holders", "hub")
    before = F.sum("members").over(order.rowsBetween(Window.unboundedPreceding, -1))
    alone = F.col("n") - F.sum("members").over(Window.partitionBy("set_id"))
    missing = F.col("n") - F.ceil(F.col("n") * percent / 100)
    return (
        shared.withColumn("place", F.coalesce(before, F.lit(0)) + alone)
        .where(F.col("place") <= missing)
        .where("set_id <> hub")
        .select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
    )


def _joined(percent: int):
    def run(table: pa.Table) -> pa.Table:
        names = table["set_id"].to_numpy()
        labels = components_of_similar_sets([np.frombuffer(m, np.uint64) for m in table["members"].to_pylist()], percent)
        return pa.table({"a": pa.array(names, pa.int64()), "b": pa.array(names[labels], pa.int64())})

    return run


def _thinned(blocked: DataFrame, percent: int, block_members: int) -> tuple[DataFrame, DataFrame | None]:
    """Take sets out of blocks with over ``block_members`` members until all fit, or until
    that no longer halves what is in such blocks; then they are cut into parts.

    One set of each such block is its hub, and every other set is compared with it.
    Jaccard distance obeys the triangle inequality, so a set at distance d from the hub
    links only to sets within d + r of it, where r is the largest distance of a link. A
    set linked to the hub can leave when no unlinked one is that near: whatever it links
    to is linked to the hub as well. The links to the hub are returned beside the blocks.
    """
    reach, links, before = 1 - percent / 100, None, float("inf")
    while True:
        sizes = blocked.groupBy("block").agg(F.sum(F.length("members") / 8).alias("size"), F.min("set_id").alias("hub"))
        large = sizes.where(F.col("size") > block_members).select("block", "hub", "size")
        members = large.agg(F.sum("size")).first()[0]
        if members is None:
            return blocked.withColumn("part", F.lit(0)), links
        if 2 * members > before:
            return _in_parts(blocked, large, block_members), links
        before = members
        hubs = blocked.join(large, "block").where("set_id = hub").select("block", "hub", F.col("members").alias("hub_members"))
        measured = blocked.join(hubs, "block", "left").mapInArrow(
            _distances, "block long, set_id long, members binary, hub long, distance double"
        ).checkpoint()
        unlinked = measured.where(F.col("distance") > reach + 1e-9).groupBy("block").agg(F.min("distance").alias("nearest"))
        new = measured.where(F.col("distance") <= reach + 1e-12).select(F.col("set_id").alias("a"), F.col("hub").alias("b"))
        links = new if links is None else links.union(new)
        leaves = (F.col("distance") + reach + 1e-9 < F.coalesce("nearest", F.lit(2.0))) & (F.col("distance") <= reach + 1e-12)
        blocked = (
            measured.join(unlinked, "block", "left")
            .where(F.col("hub").isNull() | ~(leaves | (F.col("set_id") == F.col("hub"))))
            .select("set_id", "members", "block")
            .checkpoint()
        )


def _in_parts(blocked: DataFrame, large: DataFrame, block_members: int) -> DataFrame:
    """Deal the sets of ``large`` blocks to parts of about ``block_members`` members.

    The sets fall into groups of half that size, and every two groups make a part, so any
    two sets meet in one. The parts grow with the square of a block, but each is one
    bounded task and all run side by side.
    """
    groups = large.select("block", (F.ceil(2 * F.col("size") / block_members) + 1).alias("groups"))
    mine = F.pmod(F.xxhash64("set_id"), F.col("groups"))
    others = F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("groups") - 1), mine)
    parts = F.transform(others, lambda other: F.least(mine, other) * F.col("groups") + F.greatest(mine, other))
    dealt = blocked.join(groups, "block", "left").withColumn("part", F.explode(F.coalesce(parts, F.array(F.lit(0).cast("long")))))
    return dealt.drop("groups")


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        distance = []
        for mine, hub in zip(batch["members"].to_pylist(), batch["hub_members"].to_pylist(), strict=True):
            if hub is None:
                distance.append(None)
                continue
            a, b = np.frombuffer(mine, np.uint64), np.frombuffer(hub, np.uint64)
            both = len(np.intersect1d(a, b, assume_unique=True))
            distance.append(1 - both / (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays(
            [batch["block"], batch["set_id"], batch["members"], batch["hub"], pa.array(distance, pa.float64())],
            ["block", "set_id", "members", "hub", "distance"],
        )
