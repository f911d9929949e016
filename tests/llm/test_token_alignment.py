"""Aligned token ids of two tokenizers, compared with a plain search over all tokens."""

from __future__ import annotations

import collections
import functools
import random

import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pantry.llm import token_alignment as T

# Made up: fragments whose blanks, signs and letters the tokenizers treat differently.
FRAGMENTS = ["the", " ", "  ", "\n", "\t", "don't", "été", "ﬁ", "漢字", "😀", "<|endoftext|>", "</s>", "<0x0A>", "1234", "...", "　", "x", "\x1c", "\r\n"]


def odd_texts(n: int) -> list[str | None]:
    pick = random.Random(5)
    made = ["".join(pick.choice(FRAGMENTS) + pick.choice(["", " "]) for _ in range(pick.randint(1, 30))) for _ in range(n)]
    return [None, "", " ", "a ▁ b", "word " * 20_000, "z" * 5000, *made, *made[:20]]


@functools.cache
def tokenizers() -> tuple[Tokenizer, sentencepiece.SentencePieceProcessor]:
    files = T.default_vocabularies()
    a = Tokenizer.from_file(files[0])
    a.encode_special_tokens = True
    return a, sentencepiece.SentencePieceProcessor(model_file=files[1])


def plain_tokens(text: str) -> tuple[list, list]:
    """(id, bytes) of each token of both tokenizers for the whole text at once."""
    a, b = tokenizers()
    alphabet = T.byte_alphabet()
    said = a.encode(" " + text, add_special_tokens=False)
    pieces = [(i, b.id_to_piece(i)) for i in b.encode(text)]
    return (
        [(i, bytes(alphabet[c] for c in t)) for i, t in zip(said.ids, said.tokens)],
        [(i, bytes([int(p[3:-1], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i, p in pieces],
    )


def plain_alignment(text: str | None) -> tuple[list, str] | None:
    """All links, and the groups as text."""
    if not text:
        return None
    a, b = plain_tokens(text)
    if not b"".join(x for _, x in a) == b"".join(x for _, x in b) == (" " + text).encode():
        return None
    at_a = [i for i, x in a for _ in x]
    a_of, b_of = ([k for k, (_, x) in enumerate(t) for _ in x] for t in (a, b))
    links = [(a[i][0], b[j][0]) for i, j in dict.fromkeys(zip(a_of, b_of))]
    groups, start = [], 0
    for k in range(1, len(at_a) + 1):
        if k == len(at_a) or (a_of[k] != a_of[k - 1] and b_of[k] != b_of[k - 1]):
            sides = [",".join(str(t[i][0]) for i in dict.fromkeys(of[start:k])) for t, of in ((a, a_of), (b, b_of))]
            groups.append("|".join(sides))
            start = k
    return links, ";".join(groups)


@pytest.mark.parametrize("common_pairs", [T.COMMON_PAIRS, 20, 0])
def test_groups_links_and_counts_match_a_plain_search(spark, common_pairs):
    texts = odd_texts(150)
    # Ids repeat and extra columns have names that the operator uses itself.
    docs = spark.createDataFrame([(i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, links string")
    aligned = T.align_tokens(docs.repartition(3), T.default_vocabularies())
    got = sorted(map(tuple, T.score_links(aligned, common_pairs).collect()))

    plain = [plain_alignment(t) for t in texts]
    counts = collections.Counter(link for p in plain if p for link in p[0])
    most = collections.defaultdict(int)
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    want = []
    for i, (t, p) in enumerate(zip(texts, plain)):
        if p is None:
            want.append((i // 2, 0, 0, 0, 0, "", 0, 0))
            continue
        n_a, n_b = map(len, plain_tokens(t))
        best = sum(counts[link] == most[link[1]] for link in p[0])
        want.append((i // 2, n_a, n_b, p[1].count("|"), len(p[0]), p[1], best, sum(counts[link] for link in p[0])))
    assert got == sorted(want)
    assert sum(p is None for p in plain) == 3  # null, empty, and the text with the blank's own sign


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    scored = T.score_links(T.align_tokens(docs, T.default_vocabularies()))
    assert scored.agg(F.count(F.lit(1))).first()[0] == 0
