"""Chat formatting with a loss mask, for any template.

A template is a function from a list of turns to a string. Where a turn's text
lies in that string is found from outside: the conversation is rendered turn by
turn, and each output is compared with the one before. What is new belongs to
the new turn. Rendering the turn with two different one-letter texts shows how
much of that stands before and after the text. A template that changes earlier
output when a turn is added rewrites history, and is reported as such; no text
of that conversation is put under the mask then, as its spans would be wrong.
"""

from __future__ import annotations

import hashlib
import os.path
import re
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turn = tuple[str, str]  # role and text

TURN = re.compile(r"<\|im_start\|>(.*?)\n(.*?)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """Breaks up control strings within a text; ``unescape`` gives it back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", lambda found: "\n" if found[1] == "n" else found[1], text, flags=re.DOTALL)


def marked_turns(turns: list[Turn]) -> str:
    """The default template: each turn between markers, its role on the first line.

    A line break within a role is escaped as a backslash and the letter n.
    """
    return "".join(f"<|im_start|>{escape(role).replace(chr(10), chr(92) + 'n')}\n{escape(text)}<|im_end|>\n" for role, text in turns)


def read_turns(formatted: str) -> list[Turn]:
    """The turns of a string that ``marked_turns`` made."""
    return [(unescape(role), unescape(text)) for role, text in TURN.findall(formatted)]


@dataclass
class Formatted:
    text: str
    spans: list[tuple[int, int]]  # of the texts under the loss mask
    rewrites_history: bool


def common_prefix(a: str, b: str) -> int:
    return len(os.path.commonprefix([a, b]))


def format_turns(turns: list[Turn], template: Callable[[list[Turn]], str] = marked_turns,
                 learn: tuple[str, ...] = ("assistant",)) -> Formatted:
    """Render ``turns`` and find the texts of the roles to learn from."""
    before, spans = template([]), []
    for i, (role, _) in enumerate(turns):
        now = template(turns[:i + 1])
        if not now.startswith(before):
            return Formatted(template(turns), [], True)
        if role in learn:
            one, other = (template([*turns[:i], (role, probe)]) for probe in "ab")
            start = len(before) + common_prefix(one[len(before):], other[len(before):])
            spans.append((start, len(now) - (len(one) - start - 1)))
        before = now
    return Formatted(before, spans, False)


def format_conversations(rows: DataFrame, template: Callable[[list[Turn]], str] = marked_turns) -> DataFrame:
    """``conv_id, n_turns, formatted, loss_spans, rewrites_history`` per conversation.

    ``rows`` has ``conv_id, turn, role, text``. Turns are in order of ``turn``,
    rows of one turn by role and text. Null roles and texts are empty; rows
    without a conversation id form one conversation.
    """

    @F.pandas_udf("formatted string, loss_spans array<struct<start:int,stop:int>>, rewrites_history boolean")
    def rendered(conversations: pd.Series) -> pd.DataFrame:
        out = [format_turns([(t["role"], t["text"]) for t in turns], template) for turns in conversations]
        return pd.DataFrame({"formatted": [x.text for x in out],
                             "loss_spans": [[{"start": a, "stop": b} for a, b in x.spans] for x in out],
                             "rewrites_history": [x.rewrites_history for x in out]})

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
                .select("conv_id", F.size("turns").cast("long").alias("n_turns"), rendered("turns").alias("made"))
                .select("conv_id", "n_turns", "made.*"))


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Digests of the turns and of the text under the loss mask, read back from the
    output of ``format_conversations`` with the default template."""

    def sha256(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    @F.pandas_udf("turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
    def digests(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, places in zip(texts, spans):
            learned = "".join(unescape(text[p["start"]:p["stop"]]) for p in places)
            turns = "".join(f"{role}\n{said}\n" for role, said in read_turns(text))
            rows.append((sha256(turns), len(learned), sha256(learned), len(text)))
        return pd.DataFrame(rows, columns=["turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

    return (formatted.select("conv_id", "n_turns", digests("formatted", "loss_spans").alias("read"))
                     .select("conv_id", "n_turns", "read.*"))
