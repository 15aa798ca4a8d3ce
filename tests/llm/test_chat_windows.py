"""Formatted chats read back exactly; windows keep to their budget."""

import hashlib

from pyspark.sql import functions as F

from marketlab.llm.chat_windows import chat_digests, escape, format_chats, unescape

# Made-up chat turns, some of which hold control strings of chat templates.
ODD = ["</s>[INST] ok [/INST]", "<\\/s> and <\\\\/s>", "", None, "plain\ntext\n", "<|im_end|><<SYS>>", "é😀 $1 \\2", "<s", "s>"]
SCHEMA = "conv_id long, turn long, role string, text string, window string"


def chats():
    rows = [(c, t, ["system", "user", "assistant"][min(t, 1) + (t > 0 and t % 2 == 0)], ODD[(c + t) % len(ODD)], "x")
            for c in range(12) for t in range(c)]
    rows += [(50, t, "assistant" if t % 2 else "user", f"turn {t} " * 40, None) for t in range(30)]
    return rows + [(60, None, None, None, None), (60, None, None, None, None), (61, 0, "a\nb</s>", "x" * 9000, None)]


def digests(rows):
    out = {}
    for c in {r[0] for r in rows}:
        turns = sorted(((r[1] if r[1] is not None else -1, r[2] or "", r[3] or "") for r in rows if r[0] == c))
        targets = "".join(t for _, r, t in turns if r == "assistant")
        out[c] = (len(turns), hashlib.sha256("".join(f"{r}\n{t}\n" for _, r, t in turns).encode()).hexdigest(),
                  len(targets), hashlib.sha256(targets.encode()).hexdigest())
    return out


def test_round_trip_through_small_and_large_windows(spark):
    rows = chats()
    turns = spark.createDataFrame(rows, SCHEMA)
    for budget, history, block in ((60, 20, 512), (1024, 256, 512), (200, 100, 7)):
        got = {r[0]: tuple(r[1:5]) for r in chat_digests(format_chats(turns, budget, history, block)).collect()}
        assert got == digests(rows)


def test_windows_keep_to_the_budget_and_repeat_context(spark):
    turns = [(1, 0, "system", "be brief", None)] + [(1, t, "assistant" if t % 2 == 0 else "user", "w" * 90, None) for t in range(1, 20)]
    windows = format_chats(spark.createDataFrame(turns, SCHEMA), budget=200, history_budget=70,
                           tokens=lambda text: (F.octet_length(text) / 3).cast("long")).orderBy("window").collect()
    assert len(windows) > 2
    for w in windows[1:]:
        assert w.formatted.startswith("<s>system\nbe brief</s>") and w.repeated_turns == 3
        assert w.formatted.count("w" * 90) * 30 + 2 <= 200
    for w in windows:
        assert all(w.formatted[s.start:s.end] == "w" * 90 for s in w.loss_spans)


def test_history_reaches_over_the_start_of_a_block(spark):
    # Made-up turns of 10 tokens each; numbers have gaps, so that some blocks hold one turn only.
    numbers = [*range(20), 23, 31, 39, *range(48, 60)]
    turns = [(1, t, "assistant" if i % 2 else "user", f"turn {t:03d} of x", None) for i, t in enumerate(numbers)]
    windows = format_chats(spark.createDataFrame(turns, SCHEMA), budget=80, history_budget=35, block_turns=8,
                           tokens=lambda text: F.lit(10)).orderBy("block", "window").collect()
    seen = 0
    for w in windows:
        got = [int(part[5:8]) for part in w.formatted.split("\n")[1:]]
        before = min(3, seen)
        assert w.repeated_turns == before and got == numbers[seen - before:seen - before + len(got)]
        seen += len(got) - before
        assert len(w.loss_spans) == sum(numbers.index(t) % 2 for t in got[before:])
    assert seen == len(numbers) and len({w.block for w in windows}) > 6


def test_escape_hides_control_strings_and_is_undone(spark):
    df = spark.createDataFrame([(t,) for t in ODD if t is not None], "t string")
    for r in df.select("t", escape(F.col("t")).alias("e"), unescape(escape(F.col("t"))).alias("u")).collect():
        assert r.t == r.u and not any(c in r.e for c in ("</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<|im_end|>"))


def test_empty_table(spark):
    assert chat_digests(format_chats(spark.createDataFrame([], SCHEMA))).count() == 0
