"""BagMinHash signatures of multisets.

An element with multiplicity w owns the levels 0 to w - 1. Levels are grouped in
octaves (0; 1; 2-3; 4-7; ...), and each octave of an element is one Poisson process
whose rate is its number of levels. A point has a time, a register and a level, found
by descending the octave's halves; points at levels that the element does not own are
skipped. A register keeps the time of its earliest point. Two multisets agree in a
register with a probability of exactly their weighted Jaccard similarity.

Points come in order of time, and a text's processes end once all its registers lie
before the next point, so large texts need little more than one number per element.
"""

from __future__ import annotations

import numpy as np

from pantry.llm.word_hashes import mix

_STEP = np.uint64(0x9E3779B97F4A7C15)


def count_elements(elements: np.ndarray, per_bag: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct elements with the bag of each and its multiplicity."""
    bag = np.repeat(np.arange(len(per_bag), dtype=np.int64), per_bag)
    order = np.lexsort((elements, bag)) if len(per_bag) >= 1 << 16 else np.argsort(
        (bag.astype(np.uint64) << np.uint64(48)) | (elements >> np.uint64(16)), kind="stable"
    )
    bag, elements = bag[order], elements[order]
    new = np.ones(len(bag), bool)
    new[1:] = (bag[1:] != bag[:-1]) | (elements[1:] != elements[:-1])
    first = np.flatnonzero(new)
    return bag[first], elements[first], np.diff(first, append=len(bag))


def signatures(elements: np.ndarray, per_bag: np.ndarray, registers: int) -> np.ndarray:
    """One row of register times for each bag; an empty bag has infinite ones."""
    bag, element, weight = count_elements(elements, per_bag)
    out = np.full(len(per_bag) * registers, np.inf)
    # About this time, all registers of a bag have had a point.
    limit = registers * (np.log(registers) + 1.5) / np.maximum(per_bag, 1)

    parts, low, size = [], 0, 1
    while len(element):
        parts.append((bag, weight, mix(element + np.array([low], np.uint64) * _STEP), np.full(len(bag), low), np.full(len(bag), size)))
        low, size = low + size, low + size
        more = weight > low
        bag, element, weight = bag[more], element[more], weight[more]
    if not parts:
        return out.reshape(-1, registers)
    bag, weight, state, low, size = (np.concatenate(x) for x in zip(*parts))
    state, time = _next(state, np.zeros(len(bag)), size)

    waiting = np.arange(len(bag))
    while len(waiting):
        now = waiting[time[waiting] <= limit[bag[waiting]]]
        while len(now):
            s = mix(state[now] ^ _STEP)
            level = low[now] + ((s & np.uint64(0xFFFFFFFF)) * size[now].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
            own = level < weight[now]
            register = ((s >> np.uint64(32)) * np.uint64(registers) >> np.uint64(32)).astype(np.int64)
            np.minimum.at(out, (bag[now] * registers + register)[own], time[now][own])
            state[now], time[now] = _next(state[now], time[now], size[now])
            now = now[time[now] <= limit[bag[now]]]
        late = out.reshape(-1, registers).max(axis=1) > limit
        waiting = waiting[late[bag[waiting]]]
        limit = np.where(late, limit * 1.3, limit)
    return out.reshape(-1, registers)


def _next(state: np.ndarray, time: np.ndarray, rate: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The next point of each process: its random state and its time."""
    state = mix(state + _STEP)
    uniform = ((state >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53
    return state, time - np.log(uniform) / rate


def band_hashes(signature: np.ndarray, rows: int) -> np.ndarray:
    """A hash of each run of ``rows`` registers."""
    parts = signature.view(np.uint64).reshape(len(signature), -1, rows)
    out = np.zeros(parts.shape[:2], np.uint64)
    for k in range(rows):
        out = mix(out * np.uint64(31) + parts[:, :, k])
    return mix(out + np.arange(out.shape[1], dtype=np.uint64))
