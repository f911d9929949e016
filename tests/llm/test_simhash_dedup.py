"""SimHash fingerprints and components, compared with a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from pantry.llm import simhash_dedup as S

ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    runs = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64(r.encode(), seed=42).intdigest() for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints: list[int]) -> list[int]:
    """For each value the smallest place that links of four bits or fewer reach."""
    lowest = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            low = min(lowest[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 4)
            changed, lowest[i] = changed or low < lowest[i], low
    return lowest


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(3)
    words = [f"w{i}É" for i in range(200)]
    base = [[pick.choice(words) for _ in range(300)] for _ in range(8)]
    near = []
    for k in range(80):
        copy = list(base[k % 8])
        for _ in range(k % 5):
            copy[pick.randrange(300)] = "other"
        near.append(" ".join(copy))
    return [None, "", " \n\t", "One", "one", "one two three", "a b c", "a b c d e", "A B\nC  d e", "x y " * 60_000, *near, *near[:9]]


@pytest.mark.parametrize("meeting", [S.MEETING, 2, 0])
def test_components_match_all_pairs(spark, texts, meeting):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (None, "lost", "x")], "doc_id long, text string, fingerprint string").repartition(3)
    got = sorted(map(tuple, S.find_close_texts(docs, meeting=meeting).collect()))
    prints = [plain_fingerprint(t) for t in texts]
    assert got == [(i, f"{p:016x}", low) for i, (p, low) in enumerate(zip(prints, plain_components(prints)))]
    assert len({low for *_, low in got}) < len(set(prints))


@pytest.mark.parametrize("size", [1, 1000, 10**6, 10**9, 10**12])
def test_close_fingerprints_always_share_a_block(size):
    masks = S.block_masks(size)
    pick = random.Random(size)
    for _ in range(500):
        flipped = sum(1 << b for b in pick.sample(range(64), 4))
        assert any(not flipped & mask for mask in masks)


def test_links_of_far_spread_values(spark):
    """Chains of four-bit steps hold together; a five-bit step breaks them."""
    values = [0, 0b1111, 0b11111111, 0b1111111111111, 2**63, 2**64 - 1]
    table = spark.createDataFrame([(int(v),) for v in np.array(values, np.uint64).view(np.int64)], "fingerprint long")
    for meeting in (100, 0):
        links = {frozenset((r["a"], r["b"])) for r in S.close_links(table, meeting).collect()}
        reached = {0}
        for _ in values:
            reached |= {x for link in links if link & reached for x in link}
        assert reached == {0, 0b1111, 0b11111111, -(2**63)}


def test_no_documents(spark):
    assert S.find_close_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
