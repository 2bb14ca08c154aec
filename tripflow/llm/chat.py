"""Chat formatting by prefix-target expansion, using only built-in Spark functions.

Each assistant turn becomes a separate training example: all preceding turns form the context, and
the loss mask covers only that turn's text.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.frames import let, get_shuffle_partitions, text_or_empty

_EXAMPLES_PER_ROW = 16


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a conversation as ``<s>[INST]role[/INST]text</s>[INST]role[/INST]text</s>...``.

    A control string inside a role or text is escaped with a backslash after its first character, so
    ``</s>`` becomes ``<\\/s>``. If it already has backslashes there, one more is added, which makes
    the escaping reversible. All other text is unchanged. ``reserved`` lists additional strings to
    escape, such as the tokenizer's other special tokens.
    """

    begin: str = "<s>"
    role_open: str = "[INST]"
    role_close: str = "[/INST]"
    turn_end: str = "</s>"
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        controls = self._controls()
        forbidden = {control[:1] for control in controls} | {"\\"}
        if any(
            len(control) < 2 or forbidden & set(control[1:]) for control in controls
        ):
            raise ValueError(
                "a control string needs two characters or more, and after its first may have"
                " neither a backslash nor a character that begins a control string"
            )
        ordered = sorted(controls)
        if any(c[0] == "\\" for c in ordered) or any(
            map(str.startswith, ordered[1:], ordered)
        ):
            raise ValueError(
                "no control string may begin with a backslash or with another one"
            )

    def escape(self, text: Column) -> Column:
        """``text`` with no control string left in it."""
        return F.regexp_replace(text, self._control_heads(r"\\*+"), r"$1\\")

    def unescape(self, text: Column) -> Column:
        """Reverse :meth:`escape` to restore the original text."""
        return F.regexp_replace(text, self._control_heads(r"\\++") + r"\\", "$1")

    def parse(self, formatted: Column) -> Column:
        """Parse a formatted conversation into an array of structs with ``role`` and ``text``."""

        def to_turn(fields: Column) -> Column:
            role = F.substr(fields[0], F.lit(len(self.role_open) + 1))
            return F.struct(
                self.unescape(role).alias("role"),
                self.unescape(fields[1]).alias("text"),
            )

        body = F.substr(formatted, F.lit(len(self.begin) + 1))
        turns = F.array_remove(F.split(body, re.escape(self.turn_end)), "")
        return F.transform(
            turns, lambda t: let(F.split(t, re.escape(self.role_close)), to_turn)
        )

    def _controls(self) -> tuple[str, ...]:
        return (
            self.begin,
            self.role_open,
            self.role_close,
            self.turn_end,
            *self.reserved,
        )

    def _control_heads(self, backslashes: str) -> str:
        """A pattern for the first character of a control string that has ``backslashes`` next."""
        heads = (
            f"{re.escape(c[0])}(?={backslashes}{re.escape(c[1:])})"
            for c in self._controls()
        )
        return f"({'|'.join(heads)})"


def expand_targets(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    target_role: str = "assistant",
    keep_unanswered: bool = False,
) -> DataFrame:
    """Build one example per ``target_role`` turn from rows of conv_id, turn, role and text.

    Each example has ``conv_id``, ``n_turns`` (including the reply), ``text``, the loss mask as code
    point offsets from ``loss_start`` to ``loss_end`` (exclusive), and ``is_whole``, which is true
    if it covers the entire conversation. With ``keep_unanswered``, a conversation that does not end
    with a reply also produces a full-length example with an empty mask, so no turn is dropped.

    Turns are ordered by ``turn``, nulls last, with ties broken by role and text. Duplicate rows are
    kept as separate turns. A null role or text is treated as empty, and rows with a null
    ``conv_id`` form one conversation. Other columns are ignored, and empty input returns an empty
    DataFrame. A conversation must fit in a single column value, as its last example does, but the
    examples of a long conversation are generated across multiple tasks.
    """
    transcripts = _format_transcripts(turns, template, target_role, keep_unanswered)
    chunk_starts = F.sequence(F.lit(1), F.size("targets"), F.lit(_EXAMPLES_PER_ROW))
    target_chunks = (
        transcripts.filter(F.size("targets") > 0)
        .withColumn("first", F.explode(chunk_starts))
        .withColumn("targets", F.slice("targets", F.col("first"), _EXAMPLES_PER_ROW))
        .repartition(get_shuffle_partitions(turns), "conv_id", "first")
    )
    return target_chunks.select("conv_id", "transcript", F.inline("targets")).select(
        "conv_id",
        "n_turns",
        F.left("transcript", F.col("loss_end") + len(template.turn_end)).alias("text"),
        "loss_start",
        "loss_end",
        "is_whole",
    )


def trainable_text(template: ChatTemplate = ChatTemplate()) -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    length = F.col("loss_end") - F.col("loss_start")
    return template.unescape(F.substr("text", F.col("loss_start") + 1, length))


def _format_transcripts(
    turns: DataFrame, template: ChatTemplate, target_role: str, keep_unanswered: bool
) -> DataFrame:
    """Format each conversation once and collect the loss mask offsets of its examples."""
    role = text_or_empty("role")
    text = text_or_empty()
    header = F.concat(
        F.lit(template.role_open), template.escape(role), F.lit(template.role_close)
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    running = turn_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    segment = F.concat(header, template.escape(text), F.lit(template.turn_end))
    text_end = (
        F.sum(F.length(segment)).over(running)
        + len(template.begin)
        - len(template.turn_end)
    )
    formatted = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text")
    ).select(
        "conv_id",
        segment.alias("piece"),
        F.when(role == target_role, F.length(template.escape(text))).alias(
            "loss_chars"
        ),
        F.row_number().over(turn_window).cast("long").alias("n_turns"),
        text_end.cast("int").alias("loss_end"),
        F.lead("role").over(turn_window).isNull().alias("is_whole"),
    )
    is_target = F.col("loss_chars").isNotNull() | (F.col("is_whole") & keep_unanswered)
    loss_start = (F.col("loss_end") - F.coalesce("loss_chars", F.lit(0))).alias(
        "loss_start"
    )
    target = F.when(is_target, F.struct("n_turns", loss_start, "loss_end", "is_whole"))
    segments = F.sort_array(F.collect_list(F.struct("n_turns", "piece")))["piece"]
    return formatted.groupBy("conv_id").agg(
        F.concat_ws("", F.lit(template.begin), segments).alias("transcript"),
        F.sort_array(F.collect_list(target)).alias("targets"),
    )
