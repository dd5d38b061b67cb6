"""Chat turns with typed content parts as training text.

A turn's content is an ordered array of parts: text, image, audio or document.
The parts are flattened into one string per turn: text is kept, an attachment
becomes a placeholder, and its reference and expanded token count are recorded
in the same order.  Turns are then joined to one training sample for each
conversation.

Control strings mark turns and attachments.  Where a text itself holds one of
them (or one of the markers that other chat models use), a backslash is put
behind its first character; reading back takes exactly that one away again, so
every text survives whole.

Nulls: a null text, role or part list counts as empty; turns without a
conversation id form one conversation of their own.  Repeated rows are turns
like any other; equal turn numbers are ordered by role, then content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_TYPE = (
    "array<struct<kind:string,text:string,ref:string,"
    "width:int,height:int,seconds:double,pages:int>>"
)
TURN, SAYS, END, TEXT = "<|turn|>", "<|says|>", "<|end|>", "<|text|>"

# First character, backslashes already there, rest of a control string.
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"
_ESCAPED = r"([<\[])\\(\\*)(\||/?s>|/?INST\]|<SYS>>|</SYS>>)"


@dataclass(frozen=True)
class Expansion:
    """Tokens that a model puts in place of one attachment's placeholder."""

    image_patch: int = 28
    audio_tokens_per_second: float = 25.0
    tokens_per_page: int = 800


def escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def text_part(text: Column) -> Column:
    """A plain text as a content of one text part."""
    none = F.lit(None)
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            text.alias("text"),
            none.cast("string").alias("ref"),
            none.cast("int").alias("width"),
            none.cast("int").alias("height"),
            none.cast("double").alias("seconds"),
            none.cast("int").alias("pages"),
        )
    ).cast(PART_TYPE)


def placeholder_name(kind: Column) -> Column:
    """An attachment's kind as it stands in its placeholder, which is never one of the control strings."""
    return F.regexp_replace(F.regexp_replace(kind, r"[^A-Za-z0-9_]", "_"), "^(turn|says|end|text)$", "$1_")


def _expanded_tokens(part: Column, expansion: Expansion) -> Column:
    """Tokens of an attachment, one at least; unknown measures count as zero."""
    patches = lambda side: F.ceil(F.coalesce(part[side], F.lit(0)) / F.lit(expansion.image_patch))
    tokens = (
        F.when(part["kind"] == "image", patches("width") * patches("height"))
        .when(part["kind"] == "audio", F.ceil(F.coalesce(part["seconds"], F.lit(0.0)) * expansion.audio_tokens_per_second))
        .otherwise(F.coalesce(part["pages"], F.lit(0)) * expansion.tokens_per_page)
    )
    return F.greatest(tokens.cast("long"), F.lit(1).cast("long"))


def format_turns(turns: DataFrame, expansion: Expansion = Expansion(), trained_role: str = "assistant") -> DataFrame:
    """One row per turn of ``turns`` (conv_id, turn, role, parts): conv_id, turn,
    ``piece`` (its formatted string), ``attachments`` (ref, kind and tokens, in the
    order of the placeholders) and the span of ``piece`` that is trained on
    (``loss_start``, ``loss_chars``; both 0 for other roles), in code points."""
    parts = F.coalesce(F.col("parts"), F.array().cast(PART_TYPE))
    is_text = lambda part: F.coalesce(part["kind"] == "text", F.lit(True))

    def flat(part: Column, i: Column) -> Column:
        # Two texts in a row keep their border, so that joining them makes no control string.
        after_text = (i > 0) & is_text(F.get(F.col("parts"), i - 1))
        text = escape(F.coalesce(part["text"], F.lit("")))
        return F.when(
            is_text(part), F.concat(F.when(after_text, F.lit(TEXT)).otherwise(F.lit("")), text)
        ).otherwise(F.concat(F.lit("<|"), placeholder_name(part["kind"]), F.lit("|>")))

    shaped = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"))
    bodies = shaped.select(
        "conv_id",
        "turn",
        "role",
        F.concat(F.lit(TURN), escape(F.col("role")), F.lit(SAYS)).alias("head"),
        F.array_join(F.transform("parts", flat), "").alias("body"),
        F.transform(
            F.filter("parts", lambda p: ~is_text(p)),
            lambda p: F.struct(p["ref"].alias("ref"), p["kind"].alias("kind"), _expanded_tokens(p, expansion).alias("tokens")),
        ).alias("attachments"),
    )
    trained = F.col("role") == trained_role
    return bodies.select(
        "conv_id",
        "turn",
        F.concat("head", "body", F.lit(END)).alias("piece"),
        "attachments",
        F.when(trained, F.length("head")).otherwise(0).alias("loss_start"),
        F.when(trained, F.length("body")).otherwise(0).alias("loss_chars"),
    )


def format_conversations(turns: DataFrame, expansion: Expansion = Expansion(), trained_role: str = "assistant") -> DataFrame:
    """One training sample per conversation: conv_id, ``formatted`` (its pieces in
    turn order, joined), ``mask`` (for each turn its ``chars`` and the span that is
    trained on, counted from the start of the turn), ``attachments`` and
    ``attachment_tokens``.

    A sample is one value by nature, so all turns of a conversation meet in one
    row; no other grouping is done."""
    pieces = format_turns(turns, expansion, trained_role)
    grouped = pieces.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("turn", "piece", "loss_start", "loss_chars", "attachments"))).alias("t")
    )
    attachments = F.flatten(F.col("t.attachments"))
    return grouped.select(
        "conv_id",
        F.array_join("t.piece", "").alias("formatted"),
        F.transform(
            "t", lambda x: F.struct(F.length(x["piece"]).alias("chars"), x["loss_start"].alias("loss_start"), x["loss_chars"].alias("loss_chars"))
        ).alias("mask"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_back(samples: DataFrame) -> DataFrame:
    """``samples`` with the turns read back from ``formatted`` and ``mask`` alone:
    ``turns`` (role, text; placeholders stay in the text) and ``trained`` (the texts
    under the mask, in order)."""
    plain = lambda s: unescape(F.replace(s, F.lit(TEXT), F.lit("")))
    cut = samples.withColumn("_pieces", F.slice(F.split("formatted", r"<\|turn\|>"), F.lit(2), F.size("mask")))
    return cut.select(
        *samples.columns,
        F.transform(
            "_pieces",
            lambda p: F.struct(
                unescape(F.substring_index(p, SAYS, 1)).alias("role"),
                plain(F.substring_index(F.substring_index(p, SAYS, -1), END, 1)).alias("text"),
            ),
        ).alias("turns"),
        F.transform(
            F.filter(F.arrays_zip(F.col("_pieces").alias("piece"), F.col("mask").alias("span")), lambda x: x["span"]["loss_start"] > 0),
            lambda x: plain(F.substring(x["piece"], x["span"]["loss_start"] + 1 - len(TURN), x["span"]["loss_chars"])),
        ).alias("trained"),
    )


def format_digests(turns: DataFrame) -> DataFrame:
    """Formats plain-text turns (conv_id, turn, role, text) and states for each
    conversation what can be read back from its sample: the number of turns, a digest
    of them, length and digest of the trained text, and the sample's length."""
    samples = format_conversations(turns.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts")))
    trained = read_back(samples).withColumn("_loss", F.array_join("trained", ""))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return trained.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
