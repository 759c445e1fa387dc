"""Linear-time, non-recursive suffix array construction with GSACA (Baier, 2016).

The Lyndon prefix of a suffix extends up to the next smaller suffix. Phase 1 sorts suffixes into
groups with equal Lyndon prefixes, processing groups in descending order. Phase 2 sorts the members
of each group by the suffixes that follow their prefixes.
"""

import numpy as np


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the suffix array of a sequence of non-negative integers."""
    # Append a sentinel smaller than every symbol; index -1 also resolves to it.
    group_ids, prev_smaller = _lyndon_groups(np.append(symbols.astype(np.int64), -1))
    return np.array(_order_within_groups(group_ids, prev_smaller)[1:], np.int64)


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Return each suffix's group ID and the index of its previous smaller suffix (-1 if none).

    A group's ID is the number of suffixes in lower groups. Suffixes are initially grouped by their
    first symbol. Processing a group appends its prefix to that of each previous smaller suffix,
    which moves those suffixes into a new group at the top of their old one.
    """
    order = np.argsort(symbols, kind="stable")
    _, group_starts, counts = np.unique(
        symbols[order], return_index=True, return_counts=True
    )
    initial_ids = np.empty(len(symbols), np.int64)
    initial_ids[order] = np.repeat(group_starts, counts)
    group_ids = initial_ids.tolist()
    prev_smaller = [-1] * len(symbols)
    sizes = [0] * len(symbols)
    members = [None] * len(symbols)
    order = order.tolist()
    for start, count in zip(group_starts.tolist(), counts.tolist(), strict=True):
        sizes[start], members[start] = count, order[start : start + count]

    current_group = len(symbols)
    # New groups are always created below the current one, so one reverse pass visits them all.
    for suffixes in reversed(members):
        current_group -= 1
        if suffixes is None or not current_group:
            continue
        child_counts = {}
        for suffix in suffixes:
            # Skip stale entries: suffixes that moved to another group are still listed here.
            if group_ids[suffix] == current_group:
                parent = suffix - 1
                while group_ids[parent] >= current_group:
                    parent = prev_smaller[parent]
                prev_smaller[suffix] = parent
                child_counts[parent] = child_counts.get(parent, 0) + 1

        if len(child_counts) == 1:
            moves = (((1, group_ids[parent]), [parent]),)
        else:
            buckets = {}
            for parent, count in child_counts.items():
                buckets.setdefault((count, group_ids[parent]), []).append(parent)
            # A prefix extended by more copies of the current prefix sorts higher.
            moves = sorted(buckets.items(), reverse=True)
        for (_, old_group), parents in moves:
            remaining = sizes[old_group] - len(parents)
            if remaining:
                new_group = old_group + remaining
                sizes[old_group], sizes[new_group], members[new_group] = (
                    remaining,
                    len(parents),
                    parents,
                )
                for parent in parents:
                    group_ids[parent] = new_group
    return group_ids, prev_smaller


def _order_within_groups(group_ids: list[int], prev_smaller: list[int]) -> list[int]:
    """Induce the final order by scanning suffixes in ascending order.

    Suffixes whose Lyndon prefix ends at the scanned suffix take the next free slot in their group.
    """
    placed_marker = -1
    order = [len(group_ids) - 1] * len(group_ids)
    next_slot = list(range(len(group_ids)))
    group_ids[-1] = placed_marker
    for successor in order:
        suffix = successor - 1
        while (group_id := group_ids[suffix]) != placed_marker:
            order[next_slot[group_id]] = suffix
            next_slot[group_id] += 1
            group_ids[suffix] = placed_marker
            suffix = prev_smaller[suffix]
    return order
