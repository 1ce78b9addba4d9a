"""Simple-8b: integers packed word by word, each word holding as many as fit.

The top four bits of a 64-bit word select how many integers share the other 60 bits, and how wide each is.
Selector 0 is an escape: the next word holds one integer of more than 60 bits as it is.
"""

from __future__ import annotations

import numpy as np

#: Integers per word for selectors 1 to 14; each takes 60 // count bits.
COUNTS = np.array([0, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = np.array([64, *(60 // COUNTS[1:])])


def pack(values: np.ndarray) -> np.ndarray:
    """The words (``uint64``) that hold ``values`` (``uint64``) in order."""
    n = len(values)
    if not n:
        return np.empty(0, np.uint64)
    # For each start, the selector with the most integers that fit; windows past the end do not fit.
    selector = np.where(values >> np.uint64(60) > 0, 0, 14).astype(np.int8)
    for code in range(13, 0, -1):
        count, width = int(COUNTS[code]), int(WIDTHS[code])
        if n < count:
            break
        wide = np.concatenate([[0], np.cumsum(values >= np.uint64(1 << width))])
        fits = np.flatnonzero(wide[count:] == wide[:-count])
        if not len(fits):
            break
        selector[fits] = code
    follow = (np.arange(n) + np.maximum(COUNTS[selector], 1)).tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = follow[at]
    first = np.array(starts)
    codes = selector[first]
    places = np.arange(len(first)) + np.concatenate([[0], np.cumsum(codes == 0)[:-1]])
    words = np.zeros(places[-1] + 1 + (codes[-1] == 0), np.uint64)
    for code in np.unique(codes).tolist():
        own = codes == code
        at, place = first[own], places[own]
        if code == 0:
            words[place + 1] = values[at]
            continue
        word = np.full(len(at), code << 60, np.uint64)
        for i in range(int(COUNTS[code])):
            word |= values[at + i] << np.uint64(i * WIDTHS[code])
        words[place] = word
    return words


def unpack(words: np.ndarray) -> np.ndarray:
    """The values that :func:`pack` put into ``words``."""
    codes = (words >> np.uint64(60)).astype(np.int8)
    if not codes.all():  # the word after an escape holds no selector
        at, raw = 0, np.zeros(len(words), bool)
        for escape in np.flatnonzero(codes == 0).tolist():
            if escape >= at:
                raw[escape + 1], at = True, escape + 2
        codes = np.where(raw, -1, codes)
    counts = np.where(codes < 0, 1, COUNTS[codes])
    ends = np.cumsum(counts)
    values = np.empty(ends[-1] if len(ends) else 0, np.uint64)
    for code in np.unique(codes).tolist():
        own = codes == code
        at = ends[own] - counts[own]
        if code < 0:
            values[at] = words[own]
        for i in range(int(COUNTS[code]) if code > 0 else 0):
            values[at + i] = words[own] >> np.uint64(i * WIDTHS[code]) & np.uint64((1 << int(WIDTHS[code])) - 1)
    return values
