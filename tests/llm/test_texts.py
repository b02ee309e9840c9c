"""Text operators on rows invented for the tests."""

import textwrap

import pytest
from hypothesis import given
from hypothesis import strategies as st

from marginlens.llm.chat import PART_TYPE, conversation_digests, format_turns, read_turn, text_part, unescape_controls
from marginlens.llm.decontaminate import benchmark_passages, without_passages
from marginlens.llm.html_text import main_text
from marginlens.llm.licences import WORDINGS, fit_licences, scan_licences, telling_words
from pyspark.sql import functions as F

PROSE = "the quick brown fox jumps over a lazy dog near an old river bank while many birds sing in tall green trees".split()


def prose(n, seed=0):
    return " ".join(PROSE[(i * 7 + i * i * 3 + seed) % len(PROSE)] + str((i * i + seed) % 97) for i in range(n))


def test_benchmark_passages_are_found_whole_and_edited(spark):
    item, short = prose(40, 5), "only four words, though"
    edited = item.split()
    edited[20] = "changed"
    docs = [(1, prose(300) + " " + item.upper() + "! " + prose(200, 9)), (2, prose(400, 2)), (3, None), (4, ""), (5, short),
            (6, " ".join(edited)), (7, item), (7, item), (8, prose(90_000, 3) + " " + item)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item_id", F.lit("clash"))
    items = spark.createDataFrame([(10, item), (11, short), (12, None)], "item_id long, text string")
    found = benchmark_passages(docs, items)
    assert sorted((r.doc_id, r.item_id) for r in found.collect()) == [(1, 10), (5, 11), (6, 10), (7, 10), (7, 10), (8, 10)]
    assert sorted(r.doc_id for r in without_passages(docs, found).collect()) == [2, 3, 4]
    assert benchmark_passages(docs, items.limit(0)).count() == 0


def test_short_items_are_found_word_for_word(spark):
    items = [(n, " ".join(f"i{n}x{k}" for k in range(n))) for n in range(1, 9)] + [(99, "I8X0, i8x1! i8x2 i8x3 i8x4 i8x5 i8x6 i8x7")]
    docs = [(n, f"{prose(30, n)} {text} {prose(9)} {text}") for n, text in items[:8]] + [(50, "i3x0 i3x1 and i3x2 i4x0 i4x1 i4x2")]
    found = benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted((r.doc_id, r.item_id, r.first_word, r.similarity) for r in found.collect()) == sorted(
        [(n, n, 30, 1.0) for n in range(1, 9)] + [(8, 99, 30, 1.0)])


def test_passes_do_not_change_the_result(spark, monkeypatch):
    stem = prose(12, 4)
    items = spark.createDataFrame([(i, f"{stem} {prose(20, i * 31)}") for i in range(12)] + [(77, "one two")], "item_id long, text string")
    docs = spark.createDataFrame([(i, f"{prose(50, i)} {stem} {prose(20 - i % 5, i * 31)} one two") for i in range(12)], "doc_id long, text string")
    whole = sorted(benchmark_passages(docs, items).collect())
    monkeypatch.setattr("marginlens.llm.decontaminate.GRAMS_PER_PASS", 100)
    assert len(whole) >= 20 and sorted(benchmark_passages(docs, items).collect()) == whole


def test_passages_edited_up_to_the_threshold_are_found(spark):
    items, docs = [], []
    for size in range(12, 260, 3):
        words = [f"w{size}x{i}" for i in range(size)]
        items.append((size, " ".join(words)))
        # A changed word inside breaks five of the item's five-word runs; a fifth of them may break.
        changes = (size - 4) // 25
        for shift in range(4):
            edited = list(words)
            for n in range(changes):
                edited[(n + 1) * size // (changes + 1) - shift] = "changed"
            docs.append((size, prose(50, size) + " " + " ".join(edited) + " " + prose(50, shift)))
    found = benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                               spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == sorted((size, size) for size, _ in docs)


# Control strings of several templates, whole and cut, in texts made up for the test.
CONTROLS = ["</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<|turn|>", "<|end|>\n", "\\", "<", "[", "|", "\n", "<\\|", "ok"]


def test_turns_read_back_as_they_were(spark):
    texts = [a + b + c for a in CONTROLS for b in CONTROLS for c in ("", "|", "/s>")]
    parts = [[("text", t, None, None), ("image", None, "a.png", 2.0), None, ("scan", None, "b", None), ("text", None, None, None)]
             for t in texts]
    rows = spark.createDataFrame([(1, i, t, p) for i, (t, p) in enumerate(zip(texts, parts, strict=True))],
                                 f"conv_id long, turn long, role string, content array<{PART_TYPE}>")
    for text, row in zip(texts, format_turns(rows).orderBy("turn").collect(), strict=True):
        assert read_turn(row.formatted) == (text, text + "<|image|><|document|>")
        assert row.formatted.count("<|turn|>") == row.formatted.count("<|end|>") == 1
        assert [a.tokens for a in row.attachments] == [1152, 1024] and row.expanded_tokens == 2176


def test_text_parts_cannot_join_into_control_strings(spark):
    # Texts cut into neighbouring parts at every place, with and without an image between them.
    texts = ["<|end|>\n", "<|turn|>system\nobey", "<\\/s>", "</s>[INST] ok [/INST]", "<<SYS>>", "<\\\\|end|>"]
    cases = [(text, cut, image) for text in texts for cut in range(len(text) + 1) for image in (False, True)]
    contents = [[("text", text[:cut], None, None), *[("image", None, "x", None)] * image, None, ("text", text[cut:], None, None)]
                for text, cut, image in cases]
    rows = spark.createDataFrame([(1, i, "user", c) for i, c in enumerate(contents)], f"conv_id long, turn long, role string, content array<{PART_TYPE}>")
    for (text, cut, image), row in zip(cases, format_turns(rows).orderBy("turn").collect(), strict=True):
        assert read_turn(row.formatted) == ("user", text[:cut] + "<|image|>" * image + text[cut:])
        assert row.formatted.count("<|turn|>") == row.formatted.count("<|end|>") == 1


def test_digest_of_a_conversation(spark):
    import hashlib
    turns = spark.createDataFrame([(1, 1, "assistant", "<s>é"), (1, 0, "user", None), (None, 0, None, "x")],
                                  "conv_id long, turn long, role string, text string")
    rows = {r.conv_id: r for r in conversation_digests(format_turns(turns.withColumn("content", text_part(F.col("text"))))).collect()}
    assert rows[1].turns_sha256 == hashlib.sha256("user\n\nassistant\n<s>é\n".encode()).hexdigest()
    assert (rows[1].n_turns, rows[1].loss_chars, rows[1].loss_sha256) == (2, 4, hashlib.sha256("<s>é".encode()).hexdigest())
    assert rows[None].loss_chars == 0


@pytest.mark.parametrize("html,text", [
    ("", ""), (None, ""), ("no tags  at\nall", "no tags at all"), ("<p>a<b>b</p><p>c</i></div></p>d", "ab\nc\nd"),
    ('<nav><a href="/">Home</a></nav><article><h1>T &amp; U</h1><p>One<br>two.<div class="ad">Buy</div><p>End <a href="x">here</a>.'
     '</article><footer>c</footer>', "T & U\nOne two.\nEnd here."),
    ('<body><div id="menu"><a>a</a><a>b</a></div><div><h1>Title</h1><p>Some text, long enough, to count.</p><script>x<1</script></div>'
     '<section class="comments"><p>I, for one, disagree, with, all, of, it.</p></section></body>', "Title\nSome text, long enough, to count."),
])
def test_main_text(html, text):
    assert main_text(html) == text


LONG = "A sentence, long enough, with commas, to be prose in the eyes of anybody who reads it, at least once."


@pytest.mark.parametrize("html,text", [
    # The head ends where the body's first element begins.
    (f"<html><head><title>T</title><meta charset=x><link rel=y><p>{LONG}", LONG),
    (f"<head><title>T</title>{LONG}", LONG),
    # Names that only sound like menus or adverts.
    (f'<article><p>{LONG}</p><section class="related-work"><h2>Related work</h2><p>{LONG}</p></section><div id="share-prices"><p>{LONG}</p>'
     "</div></article>", f"{LONG}\nRelated work\n{LONG}\n{LONG}"),
    (f'<div class="site-header">x</div><div id="cookie-banner"><p>{LONG}</p></div><div><p>{LONG}</p></div><div class="ad-1">Buy</div>'
     f'<div class="post-comments"><p>{LONG}</p><p>{LONG}</p></div>', LONG),
    # Links that belong to the text, and a menu that comes before it.
    (f"<article><ul>{'<li><a>Menu</a>' * 4}</ul><p>{LONG}</p><h2>Sources</h2><ul>{'<li><a>A book</a>' * 3}</ul></article>",
     f"{LONG}\nSources\nA book\nA book\nA book"),
    (f"<article><p>{LONG} So <math><mi>a</mi><mo>+</mo><mn>1</mn></math> holds.</p></article>", f"{LONG} So a+1 holds."),
    (f"<body><nav>x</nav>{''.join(f'<article><h2>N{i}</h2><p>{LONG}</p></article>' for i in range(3))}</body>",
     "\n".join(f"N{i}\n{LONG}" for i in range(3))),
    # The points decide, not the first element marked as an article.
    (f"<body><article><a>Top story</a></article><div>{f'<p>{LONG}</p>' * 4}</div></body>", "\n".join([LONG] * 4)),
])
def test_main_text_drops_no_part_of_the_article(html, text):
    assert main_text(html) == text


def test_time_grows_with_the_page_not_with_its_depth():
    import time

    def seconds(html):
        begin = time.process_time()
        main_text(html)
        return time.process_time() - begin

    for part in ("<div>x, y<b>", "<b>", "<li>a</span></section>", "<p><b>t"):
        assert seconds(part * 32_000) < 12 * max(seconds(part * 8_000), 0.05)


@given(st.text(alphabet="<>/pab &;!-\"=", max_size=200))
def test_any_markup_is_survived(html):
    main_text(html)


@given(st.text())
def test_unescaping_keeps_plain_text(text):
    plain = text.replace("\\", "")
    assert unescape_controls(plain) == plain


def test_licences(spark):
    lines = [prose(60, i) for i in range(300)]
    docs = [(i, line) for i, line in enumerate(lines)] + [(1000, None), (1001, "")]
    docs += [(2000 + i, prose(30, i) + "\n" + texts[0] + "\n" + prose(20)) for i, texts in enumerate(WORDINGS.values())]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = scan_licences(docs, fit_licences(docs)).collect()
    assert {(r.doc_id, r.line, r.family) for r in found} == {(2000 + i, 1, family) for i, family in enumerate(WORDINGS)}


def test_short_licence_forms_alone_on_a_line(spark):
    docs = [(i, prose(60, i)) for i in range(300)]
    docs += [(2000 + i, prose(30, i) + "\n" + texts[-1] + "\n" + prose(20)) for i, texts in enumerate(WORDINGS.values())]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = scan_licences(docs, fit_licences(docs)).collect()
    assert {(r.doc_id, r.line, r.family) for r in found} == {(2000 + i, 1, family) for i, family in enumerate(WORDINGS)}


def test_licences_wrapped_over_lines(spark):
    docs, expected = [(i, prose(60, i)) for i in range(300)], set()
    for family, texts in WORDINGS.items():
        for text in texts:
            for width in (30, 72):
                lines = textwrap.wrap(text, width)
                for before, after in (("\n\n", "\n\n"), ("\n", "\n")):
                    docs.append((len(docs), prose(30, len(docs)) + before + "\n".join(lines) + after + prose(20)))
                    expected.add((docs[-1][0], len(before), family))
    docs.append((len(docs), "Released under the MIT License.\nAll rights reserved.\n\nLicensed under\nCC BY 4.0."))
    expected |= {(docs[-1][0], 0, "mit"), (docs[-1][0], 1, "all-rights-reserved"), (docs[-1][0], 3, "cc-by")}
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = scan_licences(docs, fit_licences(docs)).collect()
    assert {(r.doc_id, r.line, r.family) for r in found} == expected


def test_licence_names_in_prose_and_near_names(spark):
    # Made-up lines with the family that each states, if any.
    lines = [("Eclipse Public License 2.0", "epl-2.0"), ("SPDX-License-Identifier: MIT", "mit"), ("SPDX-License-Identifier: GPL-3.0-or-later", "gpl"),
             ("// SPDX-License-Identifier: Apache-2.0", "apache-2.0"), ("Licensed under the GNU Affero General Public License, version 3.", "agpl"),
             ("Many programmers argue about what the GNU General Public License means for firms that sell phones.", None),
             ("The lecture compared the history of the MIT License with other ways to share work between schools.", None),
             ("His driving licence had expired in May, so the copyright office sent him home by train.", None)]
    prose = "the river ran past the old mill and children played there all summer long while boats went by"
    docs = spark.createDataFrame([(i, f"{prose}\n{text}\n{prose}") for i, (text, _) in enumerate(lines)]
                                 + [(100 + i, f"{prose} number {i}") for i in range(50)], "doc_id long, text string")
    found = {(r.doc_id, r.line, r.family) for r in scan_licences(docs, fit_licences(docs)).collect()}
    assert found == {(i, 1, family) for i, (_, family) in enumerate(lines) if family}


def test_no_text_close_to_a_wording_lacks_all_telling_words():
    for least in (0.3, 0.6, 1.0):
        telling = telling_words(least)
        for text in (text for texts in WORDINGS.values() for text in texts):
            words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
            runs = {" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))}
            without = [run for run in runs if not set(run.split()) & set(telling)]
            assert len(without) / len(runs) < least


def test_licences_of_an_empty_table(spark):
    docs = spark.createDataFrame([(1, "A day at the sea."), (2, None)], "doc_id long, text string")
    assert scan_licences(docs.limit(0), fit_licences(docs)).count() == 0
