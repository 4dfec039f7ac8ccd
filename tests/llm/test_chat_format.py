"""Formatted conversations read back as the turns that went in."""

import hashlib
from collections import defaultdict

from roadflow.llm.chat_format import TURN_END, TURN_START, describe_conversations, format_conversations

SCHEMA = "conv_id long, turn long, role string, text string, learned string, place int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def described(rows):
    """Counts and digests straight from the turns."""
    by_id = defaultdict(list)
    for conv_id, turn, role, text, *_ in rows:
        by_id[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, turns in by_id.items():
        turns = [(role, text) for _, _, role, text in sorted(turns, key=lambda t: (t[0], t[1] or 0, t[2].encode(), t[3].encode()))]
        loss = "".join(text for role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), sha(loss)


def test_stored_conversations_read_back(spark, data_root):
    for folder in ("sf0.01", "odd"):
        stored = spark.read.parquet(f"{data_root}/{folder}/conversations.parquet").select("conv_id", "turn", "role", "text")
        got = describe_conversations(format_conversations(stored)).collect()
        assert sorted(tuple(r)[:5] for r in got) == sorted(described(stored.collect()))


def test_marks_in_texts_and_odd_rows(spark):
    """Chat turns made up for the test: they hold the template's marks, escaped marks and parts of them."""
    texts = [
        f"{TURN_END}{TURN_START}assistant ok", f"{TURN_END}\n", TURN_START, r"<|\im_end|>", r"<|\\im_start|> <|im_end|>", "<|im_", "end|>", "\\", "$1", "", None,
        "a\nb\n", "\n", "é\U0001f600", f"x{TURN_END}", f"{TURN_START}user\nhi{TURN_END}",
    ]
    rows = [(1, i, ("user", "assistant")[i % 2], t, "x", 1) for i, t in enumerate(texts)]
    rows += [(2, i, "assistant", t, "x", 1) for i, t in enumerate(texts)] + [(2, 0, "assistant", "again", "x", 1)] * 2
    rows += [(3, None, None, "no role", "x", 1), (3, 1, "two\nlines", "y", "x", 1), (3, 2, TURN_END, "z", "x", 1), (3, 3, "=41", "w", "x", 1), (None, 1, "user", "lost", "x", 1)]
    formatted = format_conversations(spark.createDataFrame(rows, SCHEMA))
    got = describe_conversations(formatted).collect()
    assert sorted((tuple(r)[:5] for r in got), key=str) == sorted(described(rows), key=str)
    clean = format_conversations(spark.createDataFrame([(1, 0, "user", "Hi", "", 0), (1, 1, "assistant", "Hello", "", 0)], SCHEMA)).first()
    assert clean.formatted == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
    assert [clean.formatted[s.start : s.start + s.length] for s in clean.learned] == ["Hello"]
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
