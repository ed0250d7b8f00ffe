"""Deep-shallow sorting of text windows.

A multikey quicksort on words of eight bytes orders the windows to a shallow
depth.  What is still tied shares a long prefix, where comparing byte by byte
again and again is slow.  Those groups are ordered by blind tries: each window
is compared once with its group's first, which gives the byte where it branches
off; windows of one branch form the next node.  All groups advance together.
"""

from __future__ import annotations

import numpy as np


def sorted_windows(windows: np.ndarray, shallow: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows (equal length, uint8), and for each place whether a new value starts there."""
    order = np.arange(len(windows))
    fresh = np.zeros(len(windows), bool)
    fresh[:1] = True
    width = windows.shape[1]
    for low in range(0, min(shallow, width), 8):
        at, group = _tied(fresh)
        part = np.zeros((len(at), 8), np.uint8)
        part[:, : min(8, width - low)] = windows[order[at], low : low + 8]
        word = part.view(">u8").ravel().astype(np.uint64)
        turn = np.lexsort((word, group))
        order[at] = order[at][turn]
        word, group = word[turn], group[turn]
        fresh[at[1:][(word[1:] != word[:-1]) & (group[1:] == group[:-1])]] = True
    if width > shallow:
        _branch(windows, order, fresh, shallow)
    return order, fresh


def _tied(fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose value is not settled yet, and their groups."""
    group = np.cumsum(fresh)
    alone = fresh & np.append(fresh[1:], True)
    return np.flatnonzero(~alone), group[~alone]


def _branch(windows: np.ndarray, order: np.ndarray, fresh: np.ndarray, depth: int) -> None:
    """Order tied groups from ``depth`` on, a level of all tries at a time."""
    at, group = _tied(fresh)
    while len(at):
        lead = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        lead = np.repeat(lead, np.diff(np.append(lead, len(at))))
        own, first = windows[order[at], depth:], windows[order[at][lead], depth:]
        other = own != first
        length = np.where(other.any(1), other.argmax(1), own.shape[1])
        equal = length == own.shape[1]
        column = np.minimum(length, own.shape[1] - 1)
        byte = own[np.arange(len(at)), column].astype(np.int64)
        side = np.where(equal, 0, np.where(byte < first[np.arange(len(at)), column], -1, 1))
        byte[equal] = 0
        # what branches off earlier lies farther from the first, on either side
        turn = np.lexsort((byte, np.where(side < 0, length, -length), side, group))
        order[at] = order[at][turn]
        same = np.ones(len(at), bool)
        for key in (group, side, length, byte):
            same[1:] &= key[turn][1:] == key[turn][:-1]
        same[0] = False
        fresh[at[~same]] = True
        node, equal = np.cumsum(~same), equal[turn]
        keep = ~equal & (np.bincount(node)[node] > 1)
        at, group = at[keep], node[keep]
