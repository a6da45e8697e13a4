"""Format conversations as training windows of a bounded number of tokens.

Running token sums cut a conversation into spans of whole turns. Every window holds the system turn, a
limited stretch of earlier turns and one span of new turns. Only new assistant texts carry loss, so each is
learned once however often it is repeated as history.

A turn reads ``<|im_start|>role<|im_sep|>text<|im_end|>``. A backslash splits every control string that occurs in
a role or text, and backslashes are doubled, so the original can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
BUDGET, HISTORY = 1024, 256
#: the first character of control strings of common chat templates, where one follows
_CONTROL = r"<(?=\||/?s>|/?<SYS>|<?/SYS>)|\[(?=/?INST\])"
_TURN = r"(?s)<\|im_start\|>(.*?)<\|im_sep\|>(.*?)<\|im_end\|>"
_TOKEN = r"[\p{L}\p{M}]+|\p{N}{1,3}|[^\s\p{L}\p{M}\p{N}]"
_MARKUP_TOKENS = 3


def escape(text: Column) -> Column:
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, _CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _spot(half: int) -> Column:
    """Half of a turn's 128-bit name, by which its text finds its windows; equal turns share it."""
    known = (F.col("conv_id").isNull(), F.col("turn").isNull(), "conv_id", "turn")
    return F.xxhash64(*(known if half else reversed(known)), F.lit(half), *(("role", "text") if half else ("text", "role")))


def _spans(turns: DataFrame, budget: int, history: int) -> DataFrame:
    """Which turns each window shows, from sizes alone: ``conv_id, window, at, new, a, b``."""
    order = W.partitionBy("conv_id").orderBy("turn", "role", "a", "b")
    placed = turns.select("conv_id", "role", "size", F.struct(
        F.row_number().over(order).alias("at"), (F.sum("size").over(order.rowsBetween(W.unboundedPreceding, W.currentRow)) - F.col("size")).alias("before"),
        "size", "a", "b", (F.col("role") == "system").alias("system")).alias("t"))
    talks = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))
    first = F.get("turns", F.lit(0))
    room = F.lit(budget) - F.when(first["system"], first["size"]).otherwise(0)

    def cut(spans: Column, t: Column) -> Column:
        """Begin a span at ``t`` when the tokens since the last span's first turn no longer fit."""
        last = F.element_at(spans, -1)
        free = F.col("room") - F.when(last["from_turn"] > 1, history).otherwise(0)
        begun = F.struct(t["at"].alias("from_turn"), t["before"].alias("tokens"))
        return F.when((t["before"] + t["size"] - last["tokens"] > free) & (t["at"] > last["from_turn"]), F.concat(spans, F.array(begun))).otherwise(spans)

    def shown(span: Column, window: Column) -> Column:
        # every turn has its markup's tokens, so the history cannot reach further back than this
        reach = F.least(F.lit(history // _MARKUP_TOKENS), span["from_turn"] - 1)
        old = F.filter(F.slice("turns", span["from_turn"] - reach, reach), lambda t: span["tokens"] - t["before"] <= history)
        start = F.when(first["system"] & (span["from_turn"] > 1) & ((F.size(old) == 0) | (F.get(old, F.lit(0))["at"] > 1)), F.slice("turns", 1, 1))
        until = F.coalesce(F.get("spans", window + 1)["from_turn"], F.size("turns") + 1)
        new = F.slice("turns", span["from_turn"], until - span["from_turn"])
        return F.struct(window.alias("window"), span["from_turn"].alias("from_turn"), F.concat(F.coalesce(start, F.slice("turns", 1, 0)), old, new).alias("turns"))

    begin = F.array(F.struct(F.lit(1).alias("from_turn"), F.lit(0).cast("long").alias("tokens")))
    windows = (talks.withColumn("room", room).withColumn("spans", F.aggregate("turns", begin, cut))
               .select("conv_id", F.explode(F.transform("spans", shown)).alias("w")))
    return (windows.select("conv_id", "w.window", "w.from_turn", F.explode("w.turns").alias("t"))
            .select("conv_id", "window", "t.at", (F.col("t.at") >= F.col("from_turn")).alias("new"), "t.a", "t.b"))


def chat_windows(conversations: DataFrame, budget: int = BUDGET, history: int = HISTORY) -> DataFrame:
    """``conv_id, window, text, tokens, new_from, loss`` from rows of ``conv_id, turn, role, text`` and any other columns.

    ``new_from`` is where the turns begin that no earlier window had as new; ``loss`` lists ``start`` and ``length``
    of the assistant texts to learn, in code points of ``text``. Turns are sorted by ``turn`` (null first), then role;
    repeated rows are repeated turns. Null roles and texts are empty, and rows without ``conv_id`` form
    one conversation. A turn longer than the budget gets a window of its own.

    Windows are cut from the turns' sizes; the texts join them one turn at a time, so a conversation may be of any length.
    """
    turns = (conversations.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
             .select("*", _spot(0).alias("a"), _spot(1).alias("b")).withColumn("said", escape(F.col("text")))
             .withColumn("size", F.regexp_count("said", F.lit(_TOKEN)) + _MARKUP_TOKENS))
    spans = _spans(turns.select("conv_id", "turn", "role", "size", "a", "b"), budget, history)
    texts = turns.select("a", "b", "role", "size", F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR)).alias("head"), "said").dropDuplicates(["a", "b"])
    whole = F.concat("head", "said", F.lit(END))
    window = (spans.join(texts, ["a", "b"]).groupBy("conv_id", "window").agg(F.sum("size").alias("tokens"), F.sort_array(F.collect_list(F.struct(
        "at", "new", (F.col("role") == "assistant").alias("learn"), whole.alias("shown"), F.length("head").alias("head"), F.length("said").alias("said")))).alias("turns")))

    def learn(seen: Column, t: Column) -> Column:
        span = F.array(F.struct((seen["at"] + t["head"]).alias("start"), t["said"].alias("length")))
        return F.struct((seen["at"] + F.length(t["shown"])).alias("at"), F.when(t["new"] & t["learn"], F.concat(seen["loss"], span)).otherwise(seen["loss"]).alias("loss"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("loss"))
    before = F.aggregate(F.filter("turns", lambda t: ~t["new"]), F.lit(0), lambda n, t: n + F.length(t["shown"]))
    return window.select("conv_id", "window", F.array_join("turns.shown", "").alias("text"), "tokens", before.alias("new_from"),
                         F.aggregate("turns", nothing, learn)["loss"].alias("loss"))


def read_back(windows: DataFrame) -> DataFrame:
    """Recover every conversation from its windows alone: ``conv_id``, ``turns`` (role and text), ``learned`` (all text
    that carries loss, in order) and ``formatted_chars``."""
    learned = F.array_join(F.transform("loss", lambda s: unescape(F.substring(F.col("text"), s["start"] + 1, s["length"]))), "")
    part = windows.select("conv_id", F.struct("window", F.substring(F.col("text"), F.col("new_from") + 1, F.length("text")).alias("new"),
                                              learned.alias("learned")).alias("w"), F.length("text").alias("chars"))
    whole = (part.groupBy("conv_id").agg(F.sort_array(F.collect_list("w")).alias("w"), F.sum("chars").alias("formatted_chars"))
             .select("conv_id", "formatted_chars", F.array_join(F.col("w.new"), "").alias("shown"), F.array_join(F.col("w.learned"), "").alias("learned")))
    roles, texts = (F.regexp_extract_all("shown", F.lit(_TURN), F.lit(i)) for i in (1, 2))
    turns = F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))
    return whole.select("conv_id", turns.alias("turns"), "learned", "formatted_chars")


def window_digest(conversations: DataFrame) -> DataFrame:
    """Format conversations and digest what can be read back from the windows, per conversation."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(chat_windows(conversations)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long").alias("formatted_chars"))
