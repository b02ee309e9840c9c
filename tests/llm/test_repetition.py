"""Repetition rules against a plain Python version, on texts invented for the tests."""

import random
import re

import numpy as np

from marginlens.llm.repetition import judge_texts, longest_repeats


def plain_repeats(words):
    """For every position, the longest run of words that begins there and at another place."""
    longest = [0] * len(words)
    for i in range(len(words)):
        for j in range(i):
            n = 0
            while i + n < len(words) and words[i + n] == words[j + n]:
                n += 1
            longest[i], longest[j] = max(longest[i], n), max(longest[j], n)
    return longest


def covered(longest, least, window=None):
    return len({k for i, n in enumerate(longest) if n >= least for k in range(i, i + (window or n))})


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    longest = plain_repeats(words)
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_dup_lines": len(lines) - len(set(lines)), "n_repeat_words": covered(longest, 3, 3),
            "covered_words": covered(longest, 8), "longest_repeat": max(longest, default=0)}


def made_up_texts():
    rng = random.Random(3)
    texts = [None, "", " \n\t ", "one", "a b c d", "é ü\x0bß # $%", "same line\nsame line\n same line\nother\n\nsame line", "x " * 400]
    for vocabulary in (2, 5, 40, 1000):
        for n in (3, 60, 300):
            words = [f"wö{rng.randrange(vocabulary)}" for _ in range(n)]
            copied = words[n // 4:n // 2]
            texts.append(" ".join(words) + "\n" + "  ".join(copied))
    return texts


def test_longest_repeats_equal_plain_version():
    rng = random.Random(1)
    for vocabulary in (1, 2, 3, 30):
        for n in (0, 1, 2, 7, 90):
            words = [rng.randrange(vocabulary) for _ in range(n)]
            assert longest_repeats(np.array(words, dtype=np.int64)).tolist() == plain_repeats(words)


def test_counts_equal_plain_version(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    for row in judge_texts(docs).collect():
        want = plain_counts(texts[row.doc_id])
        assert {name: row[name] for name in want} == want, texts[row.doc_id]
        few = want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"]
        assert row.base_failed == few
        assert row.kept == (not few and want["covered_words"] <= 0.3 * want["n_words"] and want["longest_repeat"] <= 100)


def test_a_copied_passage_fails_a_long_text(spark):
    fresh, passage = [f"w{i}" for i in range(2000)], [f"p{i}" for i in range(101)]
    rows = [(1, " ".join(fresh + passage)), (2, " ".join(passage + fresh + passage)), (2, " ".join(fresh)), (None, " ".join(fresh))]
    found = judge_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((str(r.doc_id), r.kept, r.longest_repeat) for r in found) == [
        ("1", True, 0), ("2", False, 101), ("2", True, 0), ("None", True, 0)]


def test_empty_table(spark):
    assert judge_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0
