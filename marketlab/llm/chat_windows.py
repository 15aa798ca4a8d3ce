r"""Chats formatted as training windows of a token budget.

A conversation is cut between turns, never inside one.  Prefix sums of the turns' tokens
choose the spans: a window takes new turns while their sum fits what the budget leaves
beside the system turn and the repeated history.  Each later window repeats the system
turn and the last turns before it, as far as the history budget reaches.  Only assistant
texts that are new in a window are training targets, so each is learned from once.

Every turn is written as ``<s>role\ntext</s>``.  Control strings of common chat templates
inside a text get a backslash after their first character (one more if they had some
already), which ``unescape`` takes back exactly.

Defined results for odd input: a null text or role counts as empty; turns with equal or
null numbers are ordered by number (null first), role and text; repeated rows are repeated
turns; a single turn above the budget has a window to itself; an empty table gives no rows.
A conversation of more than ``block_turns`` turn numbers is split into blocks of that many,
so that no task has to hold an endless one; history reaches back over the start of a block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Control strings that a text must not contain as they are, without their first character.
CONTROL = r"(/?s>|unk>|pad>|/?INST\]|<SYS>>|</SYS>>|\|[a-z_]+\|>)"


def escape(text: Column) -> Column:
    """``text`` with a backslash inside every control string."""
    return F.regexp_replace(text, r"([<\[])(\\*)" + CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """The inverse of ``escape``."""
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + CONTROL, "$1$2$3")


def estimated_tokens(text: Column) -> Column:
    """About one token for three bytes, and two for the turn's marks."""
    return (F.octet_length(text) / F.lit(3)).cast("long") + F.lit(3)


def _earlier_turns(blocks: DataFrame, history_budget: int) -> DataFrame:
    """``conv_id, block, earlier``: the last turns before each block, as far as the history budget reaches.

    ``left`` is the number of tokens from a turn to the start of the block.  Only these few
    turns of every block meet in a conversation's windows, never its whole text.
    """
    none = F.struct(F.lit(0).cast("long").alias("total"), F.expr("filter(transform(turns, t -> struct(0L as left, t as turn)), e -> false)").alias("tail"))

    def back(state, turn):
        total = state["total"] + turn["tokens"]
        return F.struct(total.alias("total"), F.when(total <= history_budget, F.concat(F.array(F.struct(total.alias("left"), turn.alias("turn"))), state["tail"]))
                        .otherwise(state["tail"]).alias("tail"))

    in_order = Window.partitionBy("conv_id").orderBy("block")
    near = Window.partitionBy("conv_id").orderBy("end").rangeBetween(-int(history_budget), 0)
    tails = (blocks.select("conv_id", "block", F.aggregate(F.reverse("turns"), none, back).alias("b")).select("conv_id", "block", "b.*")
             .withColumn("end", F.sum("total").over(in_order))
             .withColumn("near", F.array_sort(F.collect_list(F.struct("block", "end", "tail")).over(near))))
    reached = F.expr(f"""filter(flatten(transform(filter(near, n -> n.block <= block),
        n -> transform(n.tail, e -> struct(end - n.end + e.left as left, e.turn as turn)))), e -> e.left <= {int(history_budget)})""")
    return tails.select("conv_id", "block", F.lag(reached).over(in_order).alias("earlier"))


def format_chats(turns: DataFrame, budget: int = 1024, history_budget: int = 256, block_turns: int = 512,
                 tokens=estimated_tokens) -> DataFrame:
    """Windows of the conversations in ``turns`` (``conv_id, turn, role, text``).

    Returns ``conv_id, block, window, formatted, repeated_turns, loss_spans``: the text of
    the window, how many turns at its start are repeated from earlier ones, and the spans
    (``start``, ``end``, in code points of ``formatted``) of the training targets.
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.floor(F.coalesce("turn", F.lit(0)) / block_turns).alias("block"),
                        F.struct("turn", role.alias("role"), text.alias("text"), tokens(text).cast("long").alias("tokens")).alias("t"))
    blocks = rows.groupBy("conv_id", "block").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    blocks = blocks.join(_earlier_turns(blocks, history_budget), ["conv_id", "block"], "left")
    # A later block starts with the system turn of the conversation's first block.
    opening = (turns.where(role == "system").groupBy("conv_id")
               .agg(F.min_by(text, F.coalesce("turn", F.lit(0))).alias("system_text"), F.min("turn").alias("system_turn")))
    blocks = (blocks.join(opening, "conv_id", "left")
              .withColumn("system_cost", F.coalesce(tokens(F.col("system_text")), F.lit(0))))

    # Prefix sums, then the window of each turn: a new one starts where the sum since the
    # current one's start would pass the room for new turns.
    start = F.struct(F.lit(0).cast("long").alias("total"), F.lit(0).cast("long").alias("begun"),
                     F.lit(0).alias("window"), F.array().cast("array<struct<before:bigint,window:int>>").alias("out"))

    def place(state, turn):
        room = F.greatest(F.lit(1), F.lit(budget - history_budget) - F.col("system_cost"))
        total = state["total"] + turn["tokens"]
        opens = (total - state["begun"] > room) & (state["total"] > state["begun"])
        window = state["window"] + opens.cast("int")
        return F.struct(total.alias("total"), F.when(opens, state["total"]).otherwise(state["begun"]).alias("begun"),
                        window.alias("window"),
                        F.concat(state["out"], F.array(F.struct(state["total"].alias("before"), window.alias("window")))).alias("out"))

    placed = blocks.withColumn("places", F.aggregate("turns", start, place, lambda s: s["out"]))
    windows = (placed.withColumn("window", F.explode(F.array_distinct(F.col("places.window"))))
               .withColumn("first", F.expr("array_position(places.window, window)").cast("int"))
               .withColumn("new_turns", F.expr("filter(turns, (t, i) -> places[i].window = window)"))
               # Everything before the first new turn that lies within the history budget.
               .withColumn("history", F.expr(
                   f"concat(transform(filter(coalesce(earlier, array()), e -> e.left + places[first - 1].before <= {int(history_budget)}), e -> e.turn), "
                   f"filter(turns, (t, i) -> i < first - 1 and places[first - 1].before - places[i].before <= {int(history_budget)}))"))
               .withColumn("has_system", F.expr(
                   "system_text is not null and (window > 0 or block > 0) and "
                   "not exists(concat(history, new_turns), t -> t.role = 'system' and t.turn <=> system_turn)")))
    repeated = F.concat(
        F.when(F.col("has_system"), F.array(F.struct(F.lit("system").alias("role"), F.col("system_text").alias("text"))))
        .otherwise(F.array().cast("array<struct<role:string,text:string>>")),
        F.expr("transform(history, t -> struct(t.role as role, t.text as text))"))
    windows = windows.withColumn("repeated", repeated)

    parts = F.concat(
        F.transform("repeated", lambda t: _part(t, F.lit(False))),
        F.transform("new_turns", lambda t: _part(t, t["role"] == "assistant")))
    windows = windows.select("conv_id", "block", "window", F.size("repeated").alias("repeated_turns"), parts.alias("parts"))
    no_spans = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,end:bigint>>").alias("spans"))

    def measure(state, part):
        begin = state["at"] + F.char_length(part["head"])
        end = begin + F.char_length(part["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + F.lit(len("</s>"))).alias("at"),
                        F.when(part["loss"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return windows.select(
        "conv_id", "block", "window",
        F.array_join(F.transform("parts", lambda p: F.concat(p["head"], p["body"], F.lit("</s>"))), "").alias("formatted"),
        "repeated_turns", F.aggregate("parts", no_spans, measure, lambda s: s["spans"]).alias("loss_spans"))


def _part(turn: Column, loss: Column) -> Column:
    """Head, escaped text and whether the text is a target; the role is URL-encoded."""
    return F.struct(F.concat(F.lit("<s>"), F.url_encode(turn["role"]), F.lit("\n")).alias("head"),
                    escape(turn["text"]).alias("body"), loss.alias("loss"))


def read_turns(windows: DataFrame) -> DataFrame:
    """Read formatted windows back: new turns (``role``, ``text``) and target texts, per window."""
    marked = F.expr("slice(split(formatted, '</s>', -1), repeated_turns + 1, size(split(formatted, '</s>', -1)) - 1 - repeated_turns)")
    return windows.select(
        "conv_id", "block", "window", F.char_length("formatted").alias("n_chars"),
        F.transform(marked, lambda p: F.struct(
            F.url_decode(F.substring_index(F.substr(p, F.lit(len("<s>") + 1)), "\n", 1)).alias("role"),
            unescape(F.substr(p, F.locate("\n", p) + 1)).alias("text"))).alias("turns"),
        F.transform("loss_spans", lambda s: unescape(F.substr(
            F.col("formatted"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))).alias("targets"))


def chat_digests(windows: DataFrame) -> DataFrame:
    """Per conversation, what its windows hold when read back: turns, targets and sizes.

    The digests are over the whole conversation, so its texts meet in one row here.
    """
    read = read_turns(windows).select("conv_id", F.struct("block", "window", "turns", "targets", "n_chars").alias("w"))
    chats = read.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"))
    turns, targets = F.flatten(F.col("w.turns")), F.array_join(F.flatten(F.col("w.targets")), "")
    as_text = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size(turns).cast("long").alias("n_turns"), F.sha2(as_text, 256).alias("turns_sha256"),
        F.char_length(targets).cast("long").alias("loss_chars"), F.sha2(targets, 256).alias("loss_sha256"),
        F.aggregate("w", F.lit(0).cast("long"), lambda s, w: s + w["n_chars"]).alias("formatted_chars"))
