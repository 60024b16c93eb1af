"""Linear-time, non-recursive suffix array construction by Lyndon grouping (GSACA; Baier, 2016).

A suffix's *parent* is its previous smaller suffix. Suffixes are initially grouped by first symbol. Groups are
processed in descending order: each member's parent is computed, and parents whose longest Lyndon prefix grows
as a result move to a new group directly above their old one. Each final group holds the suffixes that share
one such prefix, and a single ascending pass induces the order within every group.

A group is identified by the first rank its members will occupy in the suffix array.
"""

import numpy as np

_NONE = -1


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the suffix start offsets of an array of small non-negative integers, in lexicographic order."""
    with_sentinel = np.append(text.astype(np.int64) + 1, 0)
    return np.array(_induce_suffix_order(*_build_lyndon_groups(with_sentinel)))[1:]


def _build_lyndon_groups(text: np.ndarray) -> tuple[list[int], list[int]]:
    """Return the final group and parent of each suffix. Index -1 means "no parent" and belongs to no group."""
    counts = np.bincount(text)
    first_ranks = np.cumsum(counts) - counts
    suffixes_by_symbol = np.argsort(text, kind="stable").tolist()
    group = [*first_ranks[text].tolist(), _NONE]
    parent = [_NONE] * len(text)
    group_size = [0] * len(text)
    # Lazy deletion: suffixes that moved to another group stay listed and are skipped when the list is processed.
    members: list[list[int] | None] = [None] * len(text)
    for rank, count in zip(
        first_ranks[counts > 0].tolist(), counts[counts > 0].tolist()
    ):
        group_size[rank], members[rank] = count, suffixes_by_symbol[rank : rank + count]

    for rank in range(len(text) - 1, 0, -1):
        current_members = members.pop()
        if current_members is None:
            continue
        child_counts: dict[int, int] = {}
        for suffix in current_members:
            if group[suffix] == rank:
                prev_smaller = suffix - 1
                while group[prev_smaller] >= rank:
                    prev_smaller = parent[prev_smaller]
                parent[suffix] = prev_smaller
                child_counts[prev_smaller] = child_counts.get(prev_smaller, 0) + 1
        child_counts.pop(_NONE, None)

        subgroups: dict[tuple[int, int], list[int]] = {}
        for suffix, count in child_counts.items():
            subgroups.setdefault((count, group[suffix]), []).append(suffix)
        # Sort descending: more children means a greater Lyndon prefix, and the first subgroup split off ranks highest.
        for (_, old_group), subgroup in (
            sorted(subgroups.items(), reverse=True)
            if len(subgroups) > 1
            else subgroups.items()
        ):
            group_size[old_group] -= len(subgroup)
            new_group = old_group + group_size[old_group]
            group_size[new_group], members[new_group] = len(subgroup), subgroup
            for suffix in subgroup:
                group[suffix] = new_group
    return group, parent


def _induce_suffix_order(group: list[int], parent: list[int]) -> list[int]:
    """Induce the suffix order from the Lyndon groups.

    For each sorted suffix, insert the suffixes whose Lyndon prefix ends just before it; they all rank after it.
    """
    order = [len(parent) - 1] * len(parent)
    next_rank = list(range(len(parent)))
    for sorted_suffix in order:
        suffix = sorted_suffix - 1
        while (rank := group[suffix]) != _NONE:
            order[next_rank[rank]] = suffix
            next_rank[rank] += 1
            group[suffix] = _NONE
            suffix = parent[suffix]
    return order
