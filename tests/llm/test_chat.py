"""Chat formatting: spans, masks and templates that rewrite history."""

from __future__ import annotations

import hashlib

from isobar.llm import chat

# Made-up turns that imitate the markers and the escapes.
TURNS = [("system", ""), ("user", "hi <|im_end|>"), ("assistant", "<"), ("user", "\\<|"), ("assistant", "a<|im_start|>\\\n"),
         ("assistant", ""), ("assistant", "|im_end|>\n"), ("us\ner\\n", "\\n\n")]


def test_spans_hold_the_assistant_texts():
    made = chat.format_turns(TURNS)
    assert [chat.unescape(made.text[a:b]) for a, b in made.spans] == [t for role, t in TURNS if role == "assistant"]
    assert chat.read_turns(made.text) == TURNS
    assert not made.rewrites_history


def test_other_templates():
    plain = chat.format_turns(TURNS, lambda turns: "BEGIN" + "".join(f"[{r}] {t}~" for r, t in turns))
    assert [plain.text[a:b] for a, b in plain.spans] == [t for role, t in TURNS if role == "assistant"]
    # shows only the last turn in full
    short = chat.format_turns(TURNS, lambda turns: "".join(f"{t[:1]}." for _, t in turns[:-1]) + "".join(t for _, t in turns[-1:]))
    assert short.rewrites_history and not short.spans


def test_conversations_with_odd_rows(spark):
    rows = [(1, 1, "assistant", None), (1, 0, "user", "q"), (2, 5, "assistant", "b"), (2, 5, "assistant", "a"), (None, 0, None, "x"),
            (3, None, "assistant", "<|im_end|>"), (2, 6, "assistant", "b")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("turns", chat.F.lit(1))
    got = {r.conv_id: r for r in chat.digest_conversations(chat.format_conversations(df)).collect()}
    said = {1: "", 2: "abb", None: "", 3: "<|im_end|>"}
    assert {k: (r.loss_chars, r.loss_sha256) for k, r in got.items()} == {
        k: (len(t), hashlib.sha256(t.encode()).hexdigest()) for k, t in said.items()}
    assert got[1].turns_sha256 == hashlib.sha256(b"user\nq\nassistant\n\n").hexdigest()
    assert [got[i].n_turns for i in (1, 2, 3)] == [2, 3, 1]
    assert chat.digest_conversations(chat.format_conversations(df.limit(0))).count() == 0
