"""Chat conversations as training text, with a loss mask over what the assistant says.

A turn consists of typed parts. Text parts are written out; images, audio and
documents leave a placeholder at their place in the text, a reference to the
attachment, and the number of tokens that the placeholder will expand to. Each
turn becomes one segment, and the segments of a conversation in order are its
training text, so even a conversation of any length is never held in one piece.

A segment reads ``<|im_start|>role``, a new line, the content, ``<|im_end|>``
and a new line. Inside texts every ``<|`` gets a backslash between its two
characters (one more if there are some already), so text can't forge a marker,
and reading takes it out again.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from henhouse.session import package_on_workers

START, END = "<|im_start|>", "<|im_end|>\n"
#: Placeholders of attachments; in texts the same strings are escaped.
PLACEHOLDERS = {"image": "<|image|>", "audio": "<|audio|>", "document": "<|document|>"}
#: Pixels along an image patch, audio tokens a second, tokens a document page.
PATCH, AUDIO_RATE, PAGE_TOKENS = 14, 25, 800

PART = ("struct<kind: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def text_part(text: Column) -> Column:
    """A text as a typed part."""
    empty = {name: F.lit(None) for name in ("uri", "width", "height", "seconds", "pages")}
    return F.struct(F.lit("text").alias("kind"), text.alias("text"),
                    *(value.alias(name) for name, value in empty.items())).cast(PART)


def _visit(part: Column, visitors: dict[str, Callable[[Column], Column]], otherwise: Column) -> Column:
    """What the visitor for the part's kind makes of it."""
    result = otherwise
    for kind, visitor in visitors.items():
        result = F.when(part["kind"] == kind, visitor(part)).otherwise(result)
    return result


def _written(part: Column) -> Column:
    text = F.coalesce(escape(part["text"]), F.lit(""))
    return _visit(part, {kind: lambda _, mark=mark: F.lit(mark) for kind, mark in PLACEHOLDERS.items()}, text)


def _expanded_tokens(part: Column) -> Column:
    def whole(number: Column) -> Column:
        return F.coalesce(F.ceil(number), F.lit(1)).cast("long")

    return _visit(part, {"image": lambda p: whole(p["width"] / PATCH) * whole(p["height"] / PATCH),
                         "audio": lambda p: whole(p["seconds"] * AUDIO_RATE),
                         "document": lambda p: whole(p["pages"] * PAGE_TOKENS)}, F.lit(0).cast("long"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Write each turn as a segment of training text.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts``, an array of
    typed parts. Returns ``conv_id``, ``turn``, ``segment``, ``loss_start`` and
    ``loss_chars`` (the characters that count for the loss: an assistant's
    content), ``attachments`` (kind, uri and expanded tokens of each, in order)
    and ``expanded_tokens``. Null roles, texts and parts are empty; parts of an
    unknown kind are read as text; missing sizes count as one token. Repeated
    turns stay.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART}>"))
    content = F.array_join(F.transform(parts, _written), "")
    role = F.regexp_replace(F.regexp_replace(F.coalesce("role", F.lit("")), r"\\", r"\\\\"), "\n", r"\\n")
    head = F.concat(F.lit(START), escape(role), F.lit("\n"))
    spoken = F.coalesce(F.col("role") == "assistant", F.lit(False))
    attached = F.transform(F.filter(parts, lambda p: p["kind"].isin(*PLACEHOLDERS)), lambda p: F.struct(
        p["kind"].alias("kind"), p["uri"].alias("uri"), _expanded_tokens(p).alias("tokens")))
    return (turns.select("conv_id", "turn", head.alias("head"), content.alias("content"), spoken.alias("spoken"),
                         attached.alias("attachments"))
            .select("conv_id", "turn", F.concat("head", "content", F.lit(END)).alias("segment"),
                    F.char_length("head").cast("long").alias("loss_start"),
                    F.when(F.col("spoken"), F.char_length("content")).otherwise(0).cast("long").alias("loss_chars"),
                    "attachments", F.aggregate("attachments", F.lit(0).cast("long"), lambda n, a: n + a["tokens"])
                    .alias("expanded_tokens")))


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def read_segment(segment: str) -> tuple[str, str]:
    """Role and content of a segment; placeholders stay in the content."""
    head, _, rest = segment.removeprefix(START).partition("\n")
    role = re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(head))
    return role, unescape(rest.removesuffix(END))


def digest_conversations(segments: DataFrame) -> DataFrame:
    """Read every conversation back from its segments and sum it up.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, new line, text,
    new line for each turn), ``loss_chars`` and ``loss_sha256`` (of the text
    under the loss mask, as it was before escaping) and ``formatted_chars``.
    Turns with the same number follow in the order of their segments. Tasks
    stream over sorted segments and keep only running hashes, so a conversation
    may be of any length.
    """
    id_type = segments.schema["conv_id"].dataType
    schema = T.StructType([T.StructField("conv_id", id_type), *T._parse_datatype_string(
        "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def closed() -> pa.RecordBatch:
            rows = [(key, n, turns.hexdigest(), lost, loss.hexdigest(), chars)
                    for key, n, turns, lost, loss, chars in done]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema=arrow)

        arrow, done = None, []
        for batch in batches:
            arrow = arrow or pa.schema([pa.field("conv_id", batch.schema.field(0).type), *(
                pa.field(f.name, pa.int64() if isinstance(f.dataType, T.LongType) else pa.string())
                for f in schema.fields[1:])])
            for conv_id, segment, start, length in zip(*(column.to_pylist() for column in batch.columns)):
                if not done or done[-1][0] != conv_id:
                    done.append([conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0])
                last = done[-1]
                role, text = read_segment(segment)
                masked = unescape(segment[start:start + length])
                last[1] += 1
                last[2].update(f"{role}\n{text}\n".encode())
                last[3] += len(masked)
                last[4].update(masked.encode())
                last[5] += len(segment)
            done, last = done[:-1], done[-1:]
            if done:
                yield closed()
            done = last
        if done:
            yield closed()

    package_on_workers(segments.sparkSession)
    return (segments.select("conv_id", "turn", "segment", "loss_start", "loss_chars")
            .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment")
            .select("conv_id", "segment", "loss_start", "loss_chars").mapInArrow(run, schema))
