"""Format conversations of typed content parts as training text, with built-in expressions only.

A turn is written as ``<turn><role>user</role>content</turn>`` and a line feed. Its parts are joined by line feeds:
text as it is, and an image, audio clip or document as a placeholder such as ``<image 1>``, which stands for many
tokens once a model's encoder has expanded it. Where a text itself holds such a control string, a backslash is put
after its ``<``. So no text can forge a turn, ``unescape`` restores it exactly, and all other text is left alone.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.columns import once
from tillstream.llm.text import null_to_empty
from tillstream.operators.joins import salt_count_by_frequency

PART_FIELDS = {
    "type": "string",
    "text": "string",
    "uri": "string",
    "width": "long",
    "height": "long",
    "duration_ms": "long",
    "pages": "long",
}

_CONTROL_TOKEN_PATTERN = r"/?(?:turn|role)>|(?:image|audio|document|attachment) [0-9]"
_TURN_START = "<turn><role>"
_ROLE_END = "</role>"
_TURN_END = "</turn>\n"

# The four markers and the role.
_TOKENS_PER_TURN = 5

_SEGMENT_KEYS = ["conv_id", "segment"]


def escape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<(?=\\*+(?:{_CONTROL_TOKEN_PATTERN}))", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, rf"<\\(?=\\*+(?:{_CONTROL_TOKEN_PATTERN}))", "<")


def content_part(kind: str, **fields: Column) -> Column:
    """A part of the given type, with null in the ``PART_FIELDS`` that are not given."""
    values = {"type": F.lit(kind), **fields}
    return F.struct(
        *(
            values.get(name, F.lit(None)).cast(of).alias(name)
            for name, of in PART_FIELDS.items()
        )
    )


def with_text_parts(turns: DataFrame) -> DataFrame:
    """For turns that have only a ``text``: add ``parts``, with that text as the one part."""
    return turns.withColumn("parts", F.array(content_part("text", text=F.col("text"))))


@dataclass(frozen=True)
class PartVisitor:
    """Says for each type of part what it becomes. The settings describe a model's encoders; subclass it for others."""

    patch_pixels: int = 28
    default_image_pixels: int = 448
    audio_ms_per_token: int = 40
    default_audio_ms: int = 30_000
    tokens_per_page: int = 256

    def visit(self, part: Column) -> Column:
        """The ``placeholder`` that stands for the part or else its escaped ``text``, and its ``tokens``."""
        kind = part["type"]
        return (
            F.when(kind.isNull() | (kind == "text"), self.visit_text(part))
            .when(kind == "image", self.visit_image(part))
            .when(kind == "audio", self.visit_audio(part))
            .when(kind == "document", self.visit_document(part))
            .otherwise(self.result("attachment", F.lit(1)))
        )

    def visit_text(self, part: Column) -> Column:
        """Tokens are estimated as one for each word and each other mark."""
        text = null_to_empty(part["text"])
        tokens = F.regexp_count(text, F.lit(r"[\p{L}\p{M}\p{N}]+|\S"))
        return self.result(None, tokens, escape(text))

    def visit_image(self, part: Column) -> Column:
        sides = (
            _positive_or_default(part[side], self.default_image_pixels)
            for side in ("width", "height")
        )
        columns, rows = (F.ceil(side / self.patch_pixels) for side in sides)
        return self.result("image", columns * rows)

    def visit_audio(self, part: Column) -> Column:
        duration = _positive_or_default(part["duration_ms"], self.default_audio_ms)
        return self.result("audio", F.ceil(duration / self.audio_ms_per_token))

    def visit_document(self, part: Column) -> Column:
        return self.result(
            "document", _positive_or_default(part["pages"], 1) * self.tokens_per_page
        )

    @staticmethod
    def result(
        placeholder: str | None, tokens: Column, text: Column | None = None
    ) -> Column:
        fields = F.struct(F.lit(placeholder), F.lit(text), tokens)
        return fields.cast("struct<placeholder: string, text: string, tokens: long>")


def format_conversations(
    turns: DataFrame,
    visitor: PartVisitor = PartVisitor(),
    trained_roles: tuple[str, ...] = ("assistant",),
    turns_per_segment: int = 256,
) -> DataFrame:
    """Format ``turns`` (``conv_id``, ``turn``, ``role``, ``parts``) as one row per ``conv_id`` and ``segment``.

    A segment holds ``turns_per_segment`` consecutive turn numbers, so that an endless conversation is neither one row
    nor one task; its segments' texts in order are the whole conversation. Each has ``n_turns``, its ``text``, the
    ``loss_spans`` (``start``, ``end``; code points) of the text parts of ``trained_roles``, its ``attachments``
    (``number``, ``type``, ``uri``, ``tokens``, ``start``, ``end``) and ``n_tokens`` with the attachments expanded.

    Every row is a turn, also a repeated one. Turns are ordered by number, null last, and ties by role and parts. A
    null role, text, part or list of parts counts as empty; a part of an unknown type becomes ``<attachment n>``. Rows
    with a null ``conv_id`` are one conversation. Other columns are ignored, and no rows give no rows.
    """
    start = F.col("start")
    body_end = F.col("start") + F.length("body")
    span = start.alias("start"), body_end.alias("end")
    is_attachment = F.col("placeholder").isNotNull()
    attachment = F.struct(
        "number", F.col("placeholder").alias("type"), "uri", "tokens", *span
    )

    def in_order(values: Column) -> Column:
        return F.sort_array(F.collect_list(values))

    fragments = in_order(
        F.struct(start, F.concat("opening", "body", "closing").alias("text"))
    )
    n_turns = F.max("turn_no").cast("long")
    return (
        _build_fragments(turns, visitor, turns_per_segment)
        .groupBy(*_SEGMENT_KEYS)
        .agg(
            n_turns.alias("n_turns"),
            F.array_join(fragments["text"], "").alias("text"),
            in_order(
                F.when(
                    F.col("role").isin(*trained_roles) & ~is_attachment, F.struct(*span)
                )
            ).alias("loss_spans"),
            in_order(F.when(is_attachment, attachment)).alias("attachments"),
            (F.sum("tokens") + n_turns * _TOKENS_PER_TURN).alias("n_tokens"),
        )
    )


def parse_turns(text: Column | str) -> Column:
    """The ``role`` and unescaped ``content`` of each turn of a formatted text."""

    def parse(turn: Column) -> Column:
        role = F.substr(
            F.substring_index(turn, _ROLE_END, 1), F.lit(len(_TURN_START) + 1)
        )
        return F.struct(
            unescape(role).alias("role"),
            unescape(F.substring_index(turn, _ROLE_END, -1)).alias("content"),
        )

    return F.transform(
        F.filter(F.split(text, _TURN_END), lambda turn: turn != ""), parse
    )


def extract_loss_text(text: Column, spans: Column) -> Column:
    """All that the loss mask covers, unescaped and in order."""
    covered = F.transform(
        spans,
        lambda span: unescape(
            F.substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )
    return F.array_join(covered, "")


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted segments back, to prove per conversation that no turn and no trained text was changed.

    ``turns_sha256`` covers role, line feed, content, line feed of each turn, and ``loss_sha256`` all text under the
    loss mask. A digest cannot be split, so this audit, unlike the formatting, puts a whole conversation in one row.
    """
    parsed = formatted.withColumn("turns", once(parse_turns("text")))
    transcript = F.transform(
        "turns",
        lambda turn: F.concat_ws("\n", turn["role"], turn["content"], F.lit("")),
    )
    read_back = F.struct(
        F.col("segment").isNull(),
        "segment",
        F.array_join(transcript, "").alias("transcript"),
        extract_loss_text(F.col("text"), F.col("loss_spans")).alias("loss"),
    )
    segments = F.sort_array(F.collect_list(read_back))
    loss = F.array_join(segments["loss"], "")
    return parsed.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        F.sha2(F.array_join(segments["transcript"], ""), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(loss, 256).alias("loss_sha256"),
        F.sum(F.length("text")).alias("formatted_chars"),
        F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.size("attachments")).alias("n_attachments"),
    )


def audit_conversations(turns: DataFrame) -> DataFrame:
    """``digest_conversations`` of ``format_conversations``, with their rules for odd rows but with fewer shuffles.

    An ordinary conversation is brought together once, and formatted and read back there. One that would fill half a
    task is formatted and read back segment by segment in many tasks, and only the texts to be hashed meet.
    """
    turns = turns.select("conv_id", "turn", "role", "parts")
    is_hot = (
        salt_count_by_frequency(turns.groupBy("conv_id").count(), ["conv_id"], "count")
        > 1
    )
    ordinary = digest_conversations(
        format_conversations(turns.filter(~is_hot).repartition("conv_id"))
    )
    return ordinary.unionByName(
        digest_conversations(format_conversations(turns.filter(is_hot)))
    )


def _positive_or_default(value: Column, default: int) -> Column:
    return F.when(value > 0, value.cast("long")).otherwise(default)


def _build_fragments(
    turns: DataFrame, visitor: PartVisitor, turns_per_segment: int
) -> DataFrame:
    """A row per part: its ``body``, the ``opening`` and ``closing`` around it, and the ``start`` of the body."""
    segment = Window.partitionBy(*_SEGMENT_KEYS)
    so_far = segment.orderBy("turn_no", "part_no").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    part_no = F.zeroifnull("part_no")
    header = F.concat(
        F.lit(_TURN_START), escape(null_to_empty("role")), F.lit(_ROLE_END)
    )
    placeholder = F.concat(
        F.lit("<"),
        "placeholder",
        F.lit(" "),
        F.col("number").cast("string"),
        F.lit(">"),
    )
    end = F.sum(F.length("opening") + F.length("body") + F.length("closing")).over(
        so_far
    )
    return (
        turns.select(
            "conv_id",
            "turn",
            "role",
            "parts",
            F.floor(F.col("turn") / turns_per_segment).alias("segment"),
        )
        .withColumn(
            "turn_no", F.row_number().over(segment.orderBy("turn", "role", "parts"))
        )
        .select(
            *_SEGMENT_KEYS,
            "turn_no",
            "role",
            F.size("parts").alias("n_parts"),
            F.posexplode_outer("parts"),
        )
        .withColumnsRenamed({"pos": "part_no", "col": "part"})
        .select(
            "*",
            F.col("part.uri").alias("uri"),
            F.inline(F.array(visitor.visit(F.col("part")))),
        )
        .withColumn("number", F.count("placeholder").over(so_far))
        .withColumn("opening", F.when(part_no == 0, header).otherwise("\n"))
        .withColumn("body", F.coalesce(placeholder, "text"))
        .withColumn(
            "closing", F.when(part_no < F.col("n_parts") - 1, "").otherwise(_TURN_END)
        )
        .withColumn("start", end - F.length("body") - F.length("closing"))
    )
