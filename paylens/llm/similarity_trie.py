"""Similarity join of the sets of one block by walking a prefix tree."""

from __future__ import annotations

import numpy as np

from paylens.llm.parcels import find

# Pairs of sets whose overlaps are held at one time.
_PAIRS = 1 << 22


def components_of_similar_sets(sets: list[np.ndarray], percent: int = 75) -> np.ndarray:
    """Label every set with the smallest index it reaches over links.

    Two sets link when ``100 * |intersection| >= percent * |union|``.

    Every set is written in one global order of its members, frequent members first, so
    that similar sets share long beginnings. The sorted sets are a prefix tree: a node is
    a run of sets with the same beginning. The walk carries down how much of the node's
    beginning other sets hold, so a shared beginning is counted once for all sets below it.
    A set is no longer carried once the longest remaining length below the node cannot bring
    it to the overlap that a link needs, and a subtree is left when none remains. Most sets
    cannot lack one more member; those are looked up among the holders of the next one.
    While members that at least an eighth of all sets hold are to come and few enough pairs
    remain below a node, these are compared at once: a matrix product counts such members,
    and lists of holders the rest. So a large group of near copies costs little for each of its pairs.
    """
    count = len(sets)
    sizes = np.array([len(s) for s in sets], np.int64)
    labels = np.arange(count)
    if count < 2:
        return labels
    owner = np.repeat(labels, sizes)
    _, member, frequency = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    order = np.argsort(-frequency, kind="stable")
    rank = np.empty(len(order), np.int64)
    rank[order] = np.arange(len(order))
    member = rank[member]
    holders = owner[np.argsort(member, kind="stable")]
    frequency = frequency[order]
    holders_at = np.concatenate(([0], np.cumsum(frequency)))
    member = member[np.lexsort((member, owner))]
    # Members by rank: the frequent ones, the others that sets share, and those of one set.
    frequent, shared_by_sets = np.searchsorted(-frequency, [-max(count / 8, 2), -2], "right")
    holds = np.zeros((count, frequent), np.float32)
    holds[owner[member < frequent], member[member < frequent]] = 1
    paths = np.split(member, np.cumsum(sizes)[:-1])
    leaves = np.array(sorted(range(count), key=lambda i: paths[i].astype(">u4").tobytes()))

    def root(i: int) -> int:
        """The smallest index that ``i`` is known to reach."""
        while labels[i] != i:
            labels[i] = i = labels[labels[i]]
        return i

    def link(here: int, others: np.ndarray) -> None:
        near = [root(i) for i in {here, *np.unique(labels[others]).tolist()}]
        labels[near] = labels[others] = min(near)

    place = np.full(count, -1)  # of the sets that are carried, among them

    def held(others: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """How many of the ``ranks`` each of ``others`` holds."""
        starts, lengths = holders_at[ranks], holders_at[ranks + 1] - holders_at[ranks]
        places = np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
        place[others] = np.arange(len(others))
        found = place[holders[places]]
        place[others] = -1
        return np.bincount(found[found >= 0], minlength=len(others))

    # (first leaf, end leaf, members consumed, sets that may link below, their overlap so far,
    # and which of them may link even if they lack the next member)
    waiting = [(0, count, 0, labels.copy(), np.zeros(count, np.int64), labels.copy())]
    while waiting:
        low, high, depth, others, overlap, free = waiting.pop()
        if len(free) < len(others):
            following = paths[leaves[low]][depth]
            having = find(others, holders[holders_at[following] : holders_at[following + 1]])
            carried = np.union1d(free, having[having >= 0])
            others, overlap = others[carried], overlap[carried]
        below = sizes[leaves[low:high]]
        possible = overlap + (below.max() - depth)
        alive = (100 + percent) * possible >= percent * (sizes[others] + below.min())
        others, overlap = others[alive], overlap[alive]
        if not len(others) or (high - low == 1 and len(others) == 1 and others[0] == leaves[low]):
            continue
        consumed = paths[leaves[low]][depth - 1] + 1 if depth else 0
        if consumed < frequent and (high - low) * len(others) <= _PAIRS:
            here = leaves[low:high]
            common = holds[here, consumed:] @ holds[others, consumed:].T
            for i, counted in zip(here.tolist(), common, strict=True):
                rest = paths[i][slice(*np.searchsorted(paths[i], [frequent, shared_by_sets]))]
                total = overlap + counted.astype(np.int64) + held(others, rest)
                link(i, others[(100 + percent) * total >= percent * (sizes[others] + sizes[i])])
            continue
        first, last = paths[leaves[low]], paths[leaves[high - 1]]
        shared = min(len(first), len(last))
        differs = np.flatnonzero(first[depth:shared] != last[depth:shared])
        end = depth + int(differs[0]) if len(differs) else shared
        if end > depth:
            overlap = overlap + held(others, first[depth:end])
        split = low
        while split < high and len(paths[leaves[split]]) == end:
            here = leaves[split]
            link(here, others[(100 + percent) * overlap >= percent * (sizes[others] + sizes[here])])
            split += 1
        if split < high:
            following = np.array([paths[i][end] for i in leaves[split:high]])
            cuts = [split, *(split + 1 + np.flatnonzero(following[1:] != following[:-1])).tolist(), high]
            # The largest child is walked last, so few overlaps wait at a time.
            children = sorted(zip(cuts[:-1], cuts[1:], strict=True), key=lambda c: c[0] - c[1])
            below = sizes[leaves[split:high]]
            free = np.flatnonzero((100 + percent) * (overlap + below.max() - end - 1) >= percent * (sizes[others] + below.min()))
            waiting += [(a, b, end, others, overlap, free) for a, b in children]
    return np.array([root(i) for i in range(count)])
