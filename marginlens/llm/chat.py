"""Chat turns as training text, with typed content parts and a loss mask.

A turn is written as ``<|turn|>role``, a line end, its content and ``<|end|>``
with a line end. Content is a list of typed parts, which are flattened in order:
text stays text, every image, audio clip and document becomes a placeholder such
as ``<|image|>``, and its reference and the tokens it will expand to are recorded
beside the text.

Control strings of common chat templates inside a text get a backslash after
their first character, so no text can open or close a turn; reading the turn back
removes it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marginlens.llm import words as W

TURN, END = "<|turn|>", "<|end|>\n"
PART_TYPE = "struct<type: string, text: string, uri: string, units: double>"
# Tokens per image tile, second of audio and page of a document.
TOKENS_PER_UNIT = {"image": 576.0, "audio": 25.0, "document": 1024.0}
LEARNED_ROLES = ("assistant",)

# Control strings begin with < or [ and go on as listed.
_REST = r"\||/?s>|/?INST\]|</?SYS>>"
_ESCAPE = rf"([<\[])(\\*)(?={_REST})"
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_REST})")


def escape_controls(text: Column) -> Column:
    """``text`` with a backslash inside every control string."""
    return F.regexp_replace(text, _ESCAPE, r"$1\\$2")


def unescape_controls(text: str) -> str:
    """The text that ``escape_controls`` was given."""
    return _UNESCAPE.sub(r"\1\2", text)


def _escape_role(role: Column) -> Column:
    return escape_controls(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape_controls(role))


def text_part(text: Column) -> Column:
    """Content of a single text part."""
    return F.array(F.struct(F.lit("text").alias("type"), text.alias("text"), F.lit(None).cast("string").alias("uri"),
                            F.lit(None).cast("double").alias("units")))


def format_turns(turns: DataFrame, conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                 content_column: str = "content", tokens_per_unit: dict[str, float] | None = None,
                 learned_roles: tuple[str, ...] = LEARNED_ROLES) -> DataFrame:
    """Format every turn; a conversation's text is that of its turns in order.

    ``content`` is an array of parts (``PART_TYPE``). Returns one row per row of
    ``turns``: conv_id, turn, ``formatted``, ``loss_start`` and ``loss_end`` (code
    points of ``formatted`` that are learned, NULL where nothing is),
    ``attachments`` (place among the turn's placeholders, type, uri, tokens) and
    ``expanded_tokens`` (sum over the attachments).

    NULL content, parts and texts are empty; a NULL role is an empty role that is
    not learned. Parts of an unknown type count as documents, parts without units
    as one unit. Turns are formatted one by one, so a conversation may have any
    number of them.
    """
    rates = F.create_map(*[F.lit(x) for pair in (tokens_per_unit or TOKENS_PER_UNIT).items() for x in pair])
    parts = F.filter(F.coalesce(F.col(content_column).cast(f"array<{PART_TYPE}>"), F.array().cast(f"array<{PART_TYPE}>")),
                     lambda p: p.isNotNull())

    def kind(part: Column) -> Column:
        return F.when(part["type"].isin("text", *TOKENS_PER_UNIT), part["type"]).otherwise(F.lit("document"))

    # Neighbouring texts are one text before its control strings are escaped, lest they join into one.
    def add(done: Column, part: Column) -> Column:
        text = kind(part) == "text"
        closed = F.concat(done["flat"], escape_controls(done["text"]), F.lit("<|"), kind(part), F.lit("|>"))
        return F.struct(F.when(text, done["flat"]).otherwise(closed).alias("flat"),
                        F.when(text, F.concat(done["text"], F.coalesce(part["text"], F.lit("")))).otherwise("").alias("text"))

    flat = F.aggregate(parts, F.struct(F.lit("").alias("flat"), F.lit("").alias("text")), add,
                       lambda done: F.concat(done["flat"], escape_controls(done["text"])))
    attached = F.transform(F.filter(parts, lambda p: kind(p) != "text"), lambda p, i: F.struct(
        i.alias("place"), kind(p).alias("type"), p["uri"].alias("uri"),
        F.ceil(F.coalesce(p["units"], F.lit(1.0)) * F.element_at(rates, kind(p))).alias("tokens")))
    role = F.coalesce(F.col(role_column).cast("string"), F.lit(""))
    opened = turns.select(F.col(conversation_column).alias("conv_id"), F.col(turn_column).alias("turn"),
                          F.concat(F.lit(TURN), _escape_role(role), F.lit("\n")).alias("head"), flat.alias("body"),
                          role.isin(*learned_roles).alias("learned"), attached.alias("attachments"))
    return opened.select(
        "conv_id", "turn", F.concat("head", "body", F.lit(END)).alias("formatted"),
        F.when(F.col("learned"), F.length("head")).alias("loss_start"),
        F.when(F.col("learned"), F.length("head") + F.length("body")).alias("loss_end"), "attachments",
        F.aggregate("attachments", F.lit(0).cast("long"), lambda total, a: total + a["tokens"]).alias("expanded_tokens"))


def read_turn(formatted: str) -> tuple[str, str]:
    """Role and text of a formatted turn, as they were before formatting."""
    head, body = formatted.removeprefix(TURN).removesuffix(END).split("\n", 1)
    return _unescape_role(head), unescape_controls(body)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Digests of every conversation, read back from its formatted turns.

    Returns conv_id, n_turns, turns_sha256 (role, line end, text, line end of each
    turn), loss_chars and loss_sha256 (the text under the loss mask) and
    formatted_chars. Turns without a number come last, those of one number in the
    order of their formatted text. The turns stream through in order, so a
    conversation of any length takes little memory.
    """
    W.bound_batches(formatted.sparkSession)
    ordered = formatted.select("conv_id", "turn", "formatted", "loss_start", "loss_end").repartition("conv_id")
    ordered = ordered.sortWithinPartitions("conv_id", F.col("turn").asc_nulls_last(), "formatted").drop("turn")

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        current, turns, learned, counts = None, None, None, [0, 0, 0]

        def row() -> tuple:
            return current[0], counts[0], turns.hexdigest(), counts[1], learned.hexdigest(), counts[2]

        for batch in batches:
            done = []
            for conv, text, start, end in zip(batch["conv_id"], batch["formatted"], batch["loss_start"], batch["loss_end"],
                                              strict=True):
                key = (None if pd.isna(conv) else int(conv),)
                if key != current:
                    if current is not None:
                        done.append(row())
                    current, turns, learned, counts = key, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
                role, said = read_turn(text)
                turns.update(f"{role}\n{said}\n".encode())
                under = "" if pd.isna(start) else unescape_controls(text[int(start):int(end)])
                learned.update(under.encode())
                counts = [counts[0] + 1, counts[1] + len(under), counts[2] + len(text)]
            if done:
                yield pd.DataFrame(done, columns=columns).astype({"conv_id": "Int64"})
        if current is not None:
            yield pd.DataFrame([row()], columns=columns).astype({"conv_id": "Int64"})

    return ordered.mapInPandas(digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
                                       "formatted_chars long")
