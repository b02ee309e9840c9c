"""Token alignment against a plain Python version, with the vocabularies that TOKENIZER_DIR holds."""

import os
import random
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from marginlens.llm.storage import Scratch
from marginlens.llm.token_alignment import align_tokenizers, score_links, shared_cuts

TEXTS = [None, "", " ", "  two  blanks ", "hello world", "<|endoftext|> </s><s> [INST]", "Größe, naïve Ünïcödé 日本語テキスト 🙂🙂!",
         "tab\tand\r\nlines\n\n\n  x", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaaaa", "don't you'll 12345.678", "a\x00b\x7f", "▁ already a mark", "hello world"]


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return [(folder / name).read_bytes() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def test_shared_cuts_equal_the_intersection():
    rng = random.Random(2)
    for _ in range(300):
        n = rng.choice([1, 2, 10, 200])
        a, b = (np.array(sorted({n, *rng.sample(range(1, n + 1), rng.randint(0, n))})) for _ in range(2))
        common, in_a, in_b = np.intersect1d(a, b, return_indices=True)
        assert [x.tolist() for x in shared_cuts(a, b)] == [in_a.tolist(), in_b.tolist()]
    ends = np.arange(2, 200_002, 2)
    assert len(shared_cuts(ends, np.append(ends[:-1] - 1, ends[-1]))[0]) == 1


def byte_letters():
    """What each letter of a byte-level vocabulary stands for, from the encoding of single bytes."""
    kept = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [i for i in range(256) if i not in kept]
    return {chr(i): i for i in kept} | {chr(256 + n): i for n, i in enumerate(moved)}


def plain_tokens(text, first, second, letters):
    """(id, bytes) of both lists, or two empty lists if the bytes are not kept."""
    if not text:
        return [], []
    a = [(i, bytes(letters[c] for c in first.id_to_token(i))) for i in first.encode(" " + text, add_special_tokens=False).ids]
    b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
         for i in second.encode(text) for p in [second.id_to_piece(i)]]
    whole = (" " + text).encode()
    return (a, b) if all(b"".join(t for _, t in own) == whole for own in (a, b)) else ([], [])


def plain_alignment(a, b):
    """Groups as text, and the id pairs of overlapping tokens."""
    ends = [list(accumulate(len(t) for _, t in own)) for own in (a, b)]
    cuts = sorted(set(ends[0]) & set(ends[1]))
    groups, links = [], []
    for low, high in zip([0, *cuts], cuts, strict=False):
        inside = [[i for (i, _), end in zip(own, stops, strict=True) if low < end <= high] for own, stops in zip((a, b), ends, strict=True)]
        groups.append("|".join(",".join(map(str, ids)) for ids in inside))
    for (i, t), end in zip(a, ends[0], strict=True):
        links += [(i, j) for (j, u), stop in zip(b, ends[1], strict=True) if end - len(t) < stop and stop - len(u) < end]
    return groups, links


def test_alignment_equals_plain_version(spark, scratch, files):
    first, second, letters = Tokenizer.from_str(files[0].decode()), sentencepiece.SentencePieceProcessor(model_proto=files[1]), byte_letters()
    first.encode_special_tokens = True
    tokens = [plain_tokens(t, first, second, letters) for t in TEXTS]
    plain = [plain_alignment(*own) for own in tokens]
    counts = Counter(pair for _, links in plain for pair in links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, links string")
    rows = score_links(align_tokenizers(docs, *files), scratch).collect()
    assert len(rows) == len(TEXTS) and any(r.n_groups < r.n_a for r in rows)
    for row in rows:
        (a, b), (groups, links) = tokens[row.doc_id], plain[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups, row.groups) == (len(a), len(b), len(groups), ";".join(groups))
        assert (row.n_links, row.count_sum) == (len(links), sum(counts[pair] for pair in links))
        assert row.n_best == sum(counts[pair] == best[pair[1]] for pair in links)


def test_rare_pairs_are_counted_too(spark, files, monkeypatch):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    want = sorted(score_links(align_tokenizers(docs, *files), Scratch(spark, "test")).collect())
    monkeypatch.setattr("marginlens.llm.token_alignment.FREQUENT_PAIRS", 30)
    assert sorted(score_links(align_tokenizers(docs, *files), Scratch(spark, "test")).collect()) == want


def test_empty_table(spark, scratch, files):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert score_links(align_tokenizers(docs, *files), scratch).count() == 0
