"""Formatting conversations for training, with a mask over what the model is to learn.

The template is a black box: a function from a list of messages to one text.
Each turn's span is found by rendering one turn more at a time and comparing
the result with the one before. A template that changes earlier text when a
turn is added (one that drops old reasoning, say) is detected and reported,
since spans found so would not hold.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Message = tuple[str, str]
Template = Callable[[list[Message]], str]

OPEN, HEADED, CLOSE = "[INST ", "]", "</s>"
_ESCAPES = {"\\": "\\\\", "[": "\\(", "]": "\\)", "<": "\\{"}
_PLAIN = {v[1]: k for k, v in _ESCAPES.items()}


def escape(text: str) -> str:
    """A text in which no control string of the template can occur; reversible."""
    return re.sub(r"[\\\[\]<]", lambda m: _ESCAPES[m[0]], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda m: _PLAIN[m[1]], text)


def instruction_template(messages: list[Message]) -> str:
    """Each turn as its role in brackets, its text and an end mark, with control strings escaped."""
    return "".join(f"{OPEN}{escape(role)}{HEADED}{escape(text)}{CLOSE}" for role, text in messages)


def read_back(formatted: str) -> list[Message]:
    """The messages that :func:`instruction_template` made this text from."""
    turns = (turn[len(OPEN):].split(HEADED, 1) for turn in formatted.split(CLOSE)[:-1])
    return [(unescape(role), unescape(text)) for role, text in turns]


class Rendered(NamedTuple):
    text: str
    spans: list[tuple[int, int]]  # of each turn's own text, without what the template puts around it
    rewrites: int  # turns whose addition changed earlier text


def render_turns(messages: list[Message], template: Template) -> Rendered:
    """Render successive prefixes of a conversation and locate each turn's text in the result.

    What a template puts around a text is measured by rendering the turn twice
    more, with two short texts that differ in every character.
    """
    before, spans, rewrites = template([]) if messages else "", [], 0
    for i, (role, text) in enumerate(messages):
        now = template(messages[:i + 1])
        if not now.startswith(before):
            rewrites += 1
        one, other = (template([*messages[:i], (role, probe)]) for probe in ("a", "b"))
        head = len(os.path.commonprefix([one, other]))
        spans.append((head, len(now) - (len(one) - head - 1)))
        before = now
    return Rendered(before, spans, rewrites)


def format_conversations(turns: DataFrame, template: Template = instruction_template,
                         learn: tuple[str, ...] = ("assistant",)) -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans, rewrites.

    ``turns`` has conv_id, turn, role and text. Turns are ordered by number,
    null first, then by role and text; null roles and texts count as empty, and
    repeated rows stay. ``loss_spans`` lists [start, end) in characters of
    ``formatted`` for every text whose role is in ``learn``; it is null where
    ``rewrites`` is not 0. Rows without a conv_id form one conversation.
    A conversation is one text and so is made by one task; successive
    rendering takes time by the square of its turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))

    def render(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conversation in batch.turns:
                messages = [(t["role"], t["text"]) for t in conversation]
                out = render_turns(messages, template)
                learned = [list(s) for s, (role, _) in zip(out.spans, messages, strict=True) if role in learn]
                rows.append((out.text, None if out.rewrites else learned, out.rewrites))
            yield pd.DataFrame(rows, columns=["formatted", "loss_spans", "rewrites"]).assign(conv_id=batch.conv_id)

    return grouped.mapInPandas(render, "conv_id long, formatted string, loss_spans array<array<int>>, rewrites int")


def digests(formatted: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text alone, as lengths and SHA-256 digests.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed
    for each turn), loss_chars and loss_sha256 (of all texts under the loss
    mask, joined), formatted_chars.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for conv_id, text, spans in zip(batch.conv_id, batch.formatted, batch.loss_spans, strict=True):
                turns = read_back(text)
                loss = "".join(unescape(text[a:b]) for a, b in spans)
                told = "".join(f"{role}\n{said}\n" for role, said in turns)
                rows.append((conv_id, len(turns), _sha256(told), len(loss), _sha256(loss), len(text)))
            yield pd.DataFrame(rows, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                                              "formatted_chars"])

    return formatted.where("rewrites = 0").mapInPandas(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
