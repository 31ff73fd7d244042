"""Chat conversations as token sequences with a loss mask.

Every turn is assembled from parts that are encoded on their own, and the ids that mark
turns are put between them, so no text can produce a marker. Control strings inside texts
are escaped as well, which keeps the decoded form unambiguous.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.session import ship_package

START, END = "<|im_start|>", "<|im_end|>"
TURNS = "conv_id long, position long, role string, first_token long, tokens array<int>, loss_from int, loss_to int"


def escaped(text: str) -> str:
    """``<|`` becomes ``<\\|``; what already looks so gets one more backslash."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescaped(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


class ChatCodec:
    """A tokenizer with two more ids, for the start and the end of a turn."""

    def __init__(self, definition: str) -> None:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark's tasks share the cores
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        self.start = self.tokenizer.get_vocab_size()
        self.end = self.start + 1

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self.tokenizer.encode_batch(texts, add_special_tokens=False)]

    def decode(self, ids: list[int]) -> str:
        return self.tokenizer.decode(ids, skip_special_tokens=False)


def tokenizer_definition(path: str | None = None) -> str:
    """The tokenizer file's text; by default the byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def formatted_turns(conversations: DataFrame, definition: str, learned_role: str = "assistant") -> DataFrame:
    """One row per turn of ``conversations`` (conv_id, turn, role, text), see ``TURNS``.

    The tokens of a conversation's rows by ``position`` are its sequence: a start id, the
    role and a line break, the text, an end id and a line break. ``first_token`` is the
    row's place in the sequence; tokens ``loss_from`` to ``loss_to`` of the row are
    learned, which is the text of turns by ``learned_role``.

    NULL roles and texts count as empty, and a NULL conv_id is a conversation like any
    other. Turns are ordered by turn (NULL first), then role and text, so repeated turns
    have one order. A conversation streams through its task and may be of any length.
    """
    spark = conversations.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(definition)
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = conversations.select(F.col("conv_id").cast("long"), "turn", text("role"), text("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(shared.value)
        (line,) = codec.encode(["\n"])
        conversation, position, first = (), 0, 0
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                roles, texts = batch["role"].to_pylist(), batch["text"].to_pylist()
                heads = codec.encode([escaped(role) + "\n" for role in roles])
                bodies = codec.encode([escaped(text) for text in texts])
                out = []
                for conv_id, role, head, body in zip(batch["conv_id"].to_pylist(), roles, heads, bodies, strict=True):
                    if (conv_id,) != conversation:
                        conversation, position, first = (conv_id,), 0, 0
                    parts = [[codec.start], head, body, [codec.end], line]
                    ends = np.cumsum([len(p) for p in parts]).tolist()
                    learned = role == learned_role
                    out.append((conv_id, position, role, first, sum(parts, []), ends[1] if learned else 0, ends[2] if learned else 0))
                    position, first = position + 1, first + ends[-1]
                yield _batch(out, _TURNS)

    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.mapInArrow(encode, TURNS)


def digests(turns: DataFrame, definition: str) -> DataFrame:
    """Read conversations back from the tokens of ``formatted_turns`` and digest them.

    Takes the rows as that function leaves them, whole conversations in order.
    """
    import hashlib

    shared = turns.sparkSession.sparkContext.broadcast(definition)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = ChatCodec(shared.value)
        current, out = None, []
        for batch in batches:
            columns = (batch[name].to_pylist() for name in ("conv_id", "position", "tokens", "loss_from", "loss_to"))
            for conv_id, position, tokens, low, high in zip(*columns, strict=True):
                if position == 0:
                    if current:
                        out.append(_digested(*current))
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                end = len(tokens) - 1 - tokens[::-1].index(codec.end)
                role, text = codec.decode(tokens[1:end]).split("\n", 1)
                current[1] += 1
                current[2].update(f"{unescaped(role)}\n{unescaped(text)}\n".encode())
                learned = unescaped(codec.decode(tokens[low:high]))
                current[3] += len(learned)
                current[4].update(learned.encode())
                current[5] += len(START) + len(role) + 1 + len(text) + len(END) + len(codec.decode(tokens[end + 1 :]))
            if len(out) >= 1000:
                yield _batch(out, _DIGESTS)
                out = []
        if current:
            yield _batch([*out, _digested(*current)], _DIGESTS)

    return turns.mapInArrow(
        read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )


def _digested(conv_id, count, turns, loss_chars, loss, chars) -> tuple:
    return conv_id, count, turns.hexdigest(), loss_chars, loss.hexdigest(), chars


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema=schema)


_TURNS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("position", pa.int64()),
        ("role", pa.string()),
        ("first_token", pa.int64()),
        ("tokens", pa.list_(pa.int32())),
        ("loss_from", pa.int32()),
        ("loss_to", pa.int32()),
    ]
)
_DIGESTS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)
