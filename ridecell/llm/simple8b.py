"""Word-aligned coding of unsigned integers: a selector and up to 60 values per 64-bit word.

The four low bits of a word select how many values of how many bits the other
60 bits hold.  Selector 0 is an escape: the next word is one plain value, for
values of more than 60 bits.  Values are coded in blocks of ``BLOCK``; no word
crosses a block's end, so any block can be decoded from its own offset.
"""

from __future__ import annotations

import numpy as np

from ridecell.llm.words import sliding

BLOCK = 256
#: values per word and bits per value, by selector
COUNTS = np.array([1, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = np.array([64, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])


def encode(values: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Code consecutive lists of the given lengths.

    Returns (words, words per block, blocks per list); every list starts a block.
    """
    values = values.astype(np.uint64)
    blocks = -(-lengths // BLOCK)
    ends = np.cumsum(lengths)
    total = int(blocks.sum())
    within = np.arange(total) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    at = np.repeat(ends - lengths, blocks) + within * BLOCK
    stop = np.minimum(at + BLOCK, np.repeat(ends, blocks))
    choice = _choices(values)
    words, owner = [], []
    active = np.arange(total)
    while len(active):
        here = at[active]
        selector = choice[here]
        over = here + COUNTS[selector] > stop[active]
        while over.any():  # fewer and wider values fit as well
            selector[over] += 1
            over = here + COUNTS[selector] > stop[active]
        word = selector.astype(np.uint64)
        for k in range(int(COUNTS[selector].max())):
            has = COUNTS[selector] > k
            has &= selector > 0
            word[has] |= values[here[has] + k] << (4 + k * BITS[selector[has]]).astype(np.uint64)
        escaped = selector == 0
        words += [word, values[here[escaped]]]
        owner += [active, active[escaped]]
        at[active] += COUNTS[selector]
        active = active[at[active] < stop[active]]
    if not words:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), blocks
    owner = np.concatenate(owner)
    return np.concatenate(words)[np.argsort(owner, kind="stable")], np.bincount(owner, minlength=total), blocks


def _choices(values: np.ndarray) -> np.ndarray:
    """For each position, the selector that packs the most values from there on."""
    choice = np.where(values >> np.uint64(60), 0, len(COUNTS) - 1)
    least = int(values.min()) if len(values) else 0
    for selector in range(len(COUNTS) - 2, 0, -1):
        count, bits = int(COUNTS[selector]), int(BITS[selector])
        if count > len(values) or least >> bits:
            continue
        fits = sliding(values, count, np.maximum) < np.uint64(1 << bits)
        choice[: len(fits)][fits] = selector
    return choice


def decode(words: np.ndarray) -> np.ndarray:
    """The values of consecutive coded words."""
    if not len(words):
        return np.zeros(0, np.uint64)
    selector = (words & np.uint64(15)).astype(np.int64)
    plain = np.zeros(len(words), bool)
    for i in np.flatnonzero(selector == 0):  # a plain value may look like an escape itself
        if not plain[i]:
            plain[i + 1] = True
    heads = np.flatnonzero(~plain)
    count = COUNTS[selector[heads]]
    first = np.repeat(np.cumsum(count) - count, count)
    bits = np.repeat(BITS[selector[heads]], count)
    shift = 4 + (np.arange(len(first)) - first) * bits
    escape = bits == 64
    shift[escape] = 0
    mask = (np.uint64(1) << np.minimum(bits, 60).astype(np.uint64)) - np.uint64(1)
    out = (np.repeat(words[heads], count) >> shift.astype(np.uint64)) & mask
    out[escape] = words[1:][plain[1:]]
    return out
