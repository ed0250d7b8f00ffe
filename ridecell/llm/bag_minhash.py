"""Signatures of weighted sets whose registers agree as often as the sets' weighted Jaccard similarity.

Each element has Poisson processes over time, one for every dyadic range of
weights (0-1, 1-2, 2-4, ...).  A point counts if its weight level lies below the
element's weight, so equal levels of two sets see equal points.  A register
keeps the earliest point that falls to it.  An element stops once its next
point comes after all registers of its set are taken.
"""

from __future__ import annotations

import numpy as np

from ridecell.llm.words import mix, window_hashes

_STEP = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64(0xFFFFFFFF)
_ELEMENT_BITS = np.uint64(44)


def shingles(hashes: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, hash) of every run of ``width`` words; a shorter text with a word has one run, of all its words."""
    sizes = np.diff(first)
    counts = np.where(sizes >= width, sizes - width + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    at = np.arange(len(owner)) + np.repeat(first[:-1] - (np.cumsum(counts) - counts), counts)
    runs = window_hashes(hashes, width)[at] if len(at) else np.zeros(0, np.uint64)
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    if len(short):
        whole = [window_hashes(hashes[first[i] : first[i + 1]], int(sizes[i]))[0] for i in short]
        owner, runs = np.concatenate([owner, short]), np.concatenate([runs, np.array(whole, np.uint64)])
    return owner, runs


def signatures(owner: np.ndarray, elements: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """A row of registers for each text; weights are how often an element occurs in it.

    A text without elements has registers of infinity.
    """
    shift = np.uint64(64) - _ELEMENT_BITS
    packed = np.sort((owner.astype(np.uint64) << _ELEMENT_BITS) | (elements >> shift))
    starts = np.flatnonzero(np.concatenate(([True], packed[1:] != packed[:-1]))) if len(packed) else np.zeros(0, np.int64)
    weight = np.diff(np.append(starts, len(packed)))
    packed = packed[starts]
    owner, seeds = (packed >> _ELEMENT_BITS).astype(np.int64), mix(packed & ((np.uint64(1) << _ELEMENT_BITS) - np.uint64(1)))
    parts, low, width = [], 0, 1
    while (above := np.flatnonzero(weight > low)).size:
        own = mix(seeds[above] + np.uint64(low * int(_STEP) % 2**64))
        parts.append((owner[above], own, np.full(len(above), width), np.minimum(weight[above] - low, width)))
        low, width = low + width, max(1, low + width)
    found = np.full((texts, registers), np.inf)
    if not parts:
        return found
    owner, seeds, width, covered = map(np.concatenate, zip(*parts, strict=True))
    time = np.zeros(len(owner))
    while len(owner):
        seeds = mix(seeds + _STEP)
        time = time - np.log(((seeds >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / width
        other = mix(seeds ^ _STEP)
        register = ((other & _LOW) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
        counts = (other >> np.uint64(32)) * 2.0**-32 * width < covered
        np.minimum.at(found.reshape(-1), (owner * registers + register)[counts], time[counts])
        active = time < found.max(1)[owner]
        owner, seeds, width, covered, time = (x[active] for x in (owner, seeds, width, covered, time))
    return found


def band_keys(found: np.ndarray, rows: int) -> np.ndarray:
    """A 64-bit key for each group of ``rows`` registers."""
    bits = found.view(np.uint64).reshape(len(found), -1, rows)
    keys = np.zeros(bits.shape[:2], np.uint64)
    for i in range(rows):
        keys = mix(keys * np.uint64(0xD6E8FEB86659FD93) + bits[:, :, i])
    return keys
