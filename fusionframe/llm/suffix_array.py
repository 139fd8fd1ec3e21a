"""Suffix arrays by induced sorting, as array operations.

Suffixes are classified by whether they are smaller or larger than the next one.
The substrings between leftmost smaller suffixes are sorted and named, the names
are sorted as a text of their own, and one pass up and one pass down through the
buckets of first characters induce the order of all suffixes from that.

A bucket is handled in waves: all of its suffixes at once, then those that they
induce in the same bucket. There are as many waves as the longest run of one
character, so this suits texts made of many short pieces.
"""

from __future__ import annotations

import numpy as np

from fusionframe.llm.text import EXACT, mixed, powers


def smaller_than_next(text: np.ndarray) -> np.ndarray:
    """Which suffixes are smaller than the one after them; the last character must be the only smallest."""
    rises = np.append(text[:-1] < text[1:], True)
    change = np.append(text[:-1] != text[1:], True)
    at = np.arange(len(text))
    end = np.minimum.accumulate(np.where(change, at, len(text))[::-1])[::-1]
    return rises[end]


class Buckets:
    """Suffixes by first character, with room for larger ones in front and smaller ones behind."""

    def __init__(self, text: np.ndarray):
        self.text, self.small = text, smaller_than_next(text)
        self.bounds = np.append(0, np.cumsum(np.bincount(text)))
        self.characters = np.flatnonzero(np.diff(self.bounds))

    def _append(self, order: np.ndarray, edge: np.ndarray, suffixes: np.ndarray, step: int) -> None:
        first = self.text[suffixes]
        by = np.argsort(first, kind="stable")
        suffixes, first = suffixes[by], first[by].astype(np.int64)
        count = np.bincount(first, minlength=len(edge))
        within = np.arange(len(first)) - (np.cumsum(count) - count)[first]
        order[edge[first] + step * within] = suffixes
        edge += step * count

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        """The order of all suffixes, given the leftmost smaller ones in theirs."""
        order = np.full(len(self.text), -1, np.int32)
        head, tail = self.bounds[:-1].copy(), self.bounds[1:] - 1
        placed = tail.copy()
        self._append(order, placed, seeds[::-1], -1)
        for c in self.characters:
            done = self.bounds[c]
            while done < head[c]:
                wave, done = order[done : head[c]] - 1, head[c]
                self._append(order, head, wave[(wave >= 0) & ~self.small[wave]], 1)
            wave = order[placed[c] + 1 : self.bounds[c + 1]] - 1
            self._append(order, head, wave[wave >= 0], 1)
        for c in self.characters[::-1]:
            done = self.bounds[c + 1] - 1
            while done > tail[c]:
                wave, done = order[tail[c] + 1 : done + 1][::-1] - 1, tail[c]
                self._append(order, tail, wave[(wave >= 0) & self.small[wave]], -1)
            wave = order[self.bounds[c] : head[c]][::-1] - 1
            self._append(order, tail, wave[(wave >= 0) & self.small[wave]], -1)
        return order


def sorted_names(names: np.ndarray, reach: int, depth: int) -> np.ndarray:
    """Ranks of the suffixes of a text of names, each rank standing for ``reach`` names so far, up to ``depth`` names."""
    if reach >= depth or names.max(initial=0) == len(names) - 1:
        return names
    pairs = names * (len(names) + 1)
    pairs[:-reach] += names[reach:] + 1
    order = np.argsort(pairs)
    ranks = np.empty_like(names)
    ranks[order] = np.cumsum(np.append(False, pairs[order][1:] != pairs[order][:-1]))
    return sorted_names(ranks, 2 * reach, depth)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of some bytes, sorted by their first ``depth`` bytes at least."""
    text = np.append(data.astype(np.int16) + 1, np.int16(0))
    buckets = Buckets(text)
    lead = np.flatnonzero(buckets.small[1:] & ~buckets.small[:-1]) + 1
    order = buckets.induce(lead)
    is_lead = np.zeros(len(text), bool)
    is_lead[lead] = True
    by_substring = order[is_lead[order]]
    # A substring reaches up to the next leftmost smaller suffix and includes its first character.
    total = np.append(np.uint64(0), np.cumsum(EXACT[np.append(data, np.uint8(0))] * powers("base", len(text))))
    ends = np.append(lead[1:] + 1, len(text))
    place = np.empty(len(text), np.int64)
    place[lead] = np.arange(len(lead))
    content = mixed((total[ends] - total[lead]) * powers("inverse", len(text))[lead]) + (ends - lead).astype(np.uint64)
    content = content[place[by_substring]]
    names = np.empty(len(lead), np.int64)
    names[place[by_substring]] = np.cumsum(np.append(False, content[1:] != content[:-1]))
    ranks = sorted_names(names, 1, depth)
    return buckets.induce(lead[np.argsort(ranks, kind="stable")])[1:]


def common_prefix_reaches(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """Which suffixes of ``order`` share ``length`` bytes or more with the one before them.

    Common prefixes are permuted: each is worked out at its suffix's place in
    the text, eight bytes at a time.
    """
    before = np.full(len(data) + 1, -1, np.int32)
    before[order[1:]] = order[:-1]
    padded = np.concatenate([data, np.zeros(length + 16, np.uint8)])
    words = np.empty(len(padded) - 8, np.uint64)
    for k in range(8):
        part = padded[k : k + (len(padded) - k) // 8 * 8].view("<u8")
        words[k::8] = part[: len(words[k::8])]
    at = np.flatnonzero(before >= 0)
    other = before[at]
    for step in [*range(0, length - 7, 8), length - 8]:
        same = words[at + step] == words[other + step]
        at, other = at[same], other[same]
    reaches = np.zeros(len(data) + 1, bool)
    reaches[at] = True
    return reaches[order]
