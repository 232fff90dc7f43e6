"""Render conversations for fine-tuning, with a loss mask aligned by token offsets."""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    floor,
    isnull,
    length,
    lit,
    sort_array,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from spendlab.llm.batches import iter_batches, iter_rows
from spendlab.llm.frames import share
from spendlab.llm.tokenizing import Encoder, read_tokenizer
from spendlab.operators.joins import lookup_join
from spendlab.operators.ranking import with_position
from spendlab.sources.workspace import stage

_FORMATTED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "formatted": pa.string(),
        "token_ids": pa.list_(pa.int32()),
        "loss_mask": pa.list_(pa.bool_()),
    }
)
_DECODED_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "n_turns": pa.int64(),
        "said": pa.string(),
        "learned": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """Turn delimiters and loss mask settings.

    A turn renders as ``turn_start``, role, ``text_start``, text, ``turn_end`` and a newline.
    The three markers are added as special tokens after the tokenizer's own. The loss covers the
    text of ``learned_roles``, plus the closing marker if ``learn_turn_end`` is set.
    """

    turn_start: str = "<turn>"
    text_start: str = "<text>"
    turn_end: str = "</turn>"
    learned_roles: Sequence[str] = ("assistant",)
    learn_turn_end: bool = False

    def __post_init__(self):
        # Markers in this format can't overlap, so adjacent text can't combine with part of one
        # to form another.
        if (
            len(
                {
                    marker
                    for marker in self.markers
                    if re.fullmatch(r"<[^<>\\]+>", marker)
                }
            )
            < 3
        ):
            raise ValueError("markers must be three different names in angle brackets")

    @property
    def markers(self) -> list[str]:
        """The special tokens that delimit a turn, in order."""
        return [self.turn_start, self.text_start, self.turn_end]


class ChatCodec:
    """Encode conversation turns as tokens and decode them back.

    Roles and texts are escaped by doubling backslashes and inserting a backslash after the first
    character of any special token. This is reversible and prevents turn or special token injection.
    """

    def __init__(self, tokenizer: Tokenizer, template: ChatTemplate):
        tokenizer.add_special_tokens(template.markers)
        self.tokenizer = tokenizer
        self.template = template
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        reserved = ["\\", *(token.content for token in added_tokens if token.special)]
        patterns = (
            f"{re.escape(literal[0])}(?={re.escape(literal[1:])})"
            for literal in reserved
        )
        self._needs_escape = re.compile("|".join(patterns))
        self._encoder = Encoder(tokenizer, match_special=True)
        self._turn = re.compile(
            "(.*?)".join(map(re.escape, template.markers)), re.DOTALL
        )

    def render(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered turns and the character spans included in the loss, in order."""
        template = self.template
        rendered = []
        spans = []
        offset = 0
        for role, text in turns:
            header = template.turn_start + self._escape(role) + template.text_start
            body = self._escape(text)
            if role in template.learned_roles:
                loss_chars = len(body) + template.learn_turn_end * len(
                    template.turn_end
                )
                spans.append((offset + len(header), offset + len(header) + loss_chars))
            rendered.append(f"{header}{body}{template.turn_end}\n")
            offset += len(rendered[-1])
        return "".join(rendered), spans

    def encode(
        self, turns: Iterable[tuple[str, str]]
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the rendered text, token IDs and loss mask for one conversation."""
        return next(self.encode_all([turns]))

    def encode_all(
        self, conversations: Iterable[Iterable[tuple[str, str]]]
    ) -> Iterator[tuple[str, np.ndarray, np.ndarray]]:
        """Render and tokenize each conversation as a whole, and build its loss mask."""
        rendered = [self.render(turns) for turns in conversations]
        texts = pa.array([formatted for formatted, _ in rendered], pa.large_string())
        encoded = self._encoder.encode_with_offsets(texts)
        for (formatted, spans), (ids, starts, ends) in zip(rendered, encoded):
            mask = np.zeros(len(ids), bool)
            for start, end in spans:
                mask[ends.searchsorted(start, "right") : starts.searchsorted(end)] = (
                    True
                )
            yield formatted, ids.view(np.int32), mask

    def decode(
        self, token_ids: np.ndarray, mask: np.ndarray
    ) -> tuple[list[tuple[str, str]], str]:
        """Decode the turns and the text included in the loss. Exact for a lossless tokenizer."""
        offsets = np.flatnonzero(np.diff(mask, prepend=False))
        decode = partial(self.tokenizer.decode, skip_special_tokens=False)
        runs = [
            decode(run.tolist())
            for run in np.split(np.asarray(token_ids, np.int32), offsets)
        ]
        turns = [
            tuple(map(self._unescape, turn))
            for turn in self._turn.findall("".join(runs))
        ]
        return turns, self._unescape("".join(runs[1::2]))

    def _escape(self, text: str) -> str:
        return self._needs_escape.sub(r"\g<0>\\", text)

    @staticmethod
    def _unescape(text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
    turns_per_part: int = 4096,
) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    Returns ``conv_id``, ``part``, the ``formatted`` text, ``token_ids`` and ``loss_mask``. Each
    conversation yields one row per ``part``. A new part starts every ``turns_per_part`` turns,
    regardless of turn numbering, so that a very long conversation can't overload a task.

    Null roles and texts are treated as empty, and text is never truncated. Every row is a turn,
    including duplicates. Ties are broken by role and text, and null turn numbers sort last.
    Rows with a null ``conv_id`` form one conversation. Other columns are ignored, and empty input
    produces empty output.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    codec = share(
        turns.sparkSession, ChatCodec(read_tokenizer(tokenizer_path), template)
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            conversations = (
                zip(row["roles"], row["texts"]) for row in iter_rows([batch])
            )
            keys = zip(batch["conv_id"].to_pylist(), batch["part"].to_pylist())
            for key, encoded in zip(keys, codec.value.encode_all(conversations)):
                yield *key, *encoded

    parts = (
        _with_parts(turns, turns_per_part)
        .groupBy("conv_id", "part")
        .agg(sort_array(collect_list("turn")).alias("turns"))
        .selectExpr("conv_id", "part", "turns.role AS roles", "turns.text AS texts")
    )
    return _map_to_rows(parts, encode, _FORMATTED_SCHEMA)


def audit_conversations(
    formatted: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Decode tokenized conversations and compute checksums of the model's input.

    Returns per ``conv_id``: ``n_turns``; ``turns_sha256`` over each turn's role and text, both
    newline-terminated; ``loss_chars`` and ``loss_sha256`` of the text included in the loss; and
    ``formatted_chars``. Parts are decoded before the shuffle, then hashed incrementally in order.
    """
    codec = share(
        formatted.sparkSession, ChatCodec(read_tokenizer(tokenizer_path), template)
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for conv_id, part, ids, mask, n_chars in zip(*batch.columns):
                arrays = (
                    column.values.to_numpy(zero_copy_only=False)
                    for column in (ids, mask)
                )
                turns, loss_text = codec.value.decode(*arrays)
                content = "".join(f"{role}\n{text}\n" for role, text in turns)
                yield conv_id.as_py(), part.as_py(), len(
                    turns
                ), content, loss_text, n_chars.as_py()

    tokens = formatted.select(
        "conv_id", "part", "token_ids", "loss_mask", length("formatted")
    )
    decoded = _map_to_rows(tokens, decode, _DECODED_SCHEMA).repartition("conv_id")
    ordered = decoded.sortWithinPartitions("conv_id", asc_nulls_last("part"))
    return _map_to_rows(ordered, _compute_digests, _DIGEST_SCHEMA)


def _with_parts(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Return ``conv_id``, a ``turn`` struct that sorts in conversation order, and its ``part``.

    Only multi-part conversations need row numbers; range partitioning spreads each across tasks.
    """
    message_fields = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    turn = struct(isnull("turn").alias("unnumbered"), "turn", *message_fields)
    df = turns.select(col("conv_id").cast("long"), turn).toDF("conv_id", "turn")
    first_part = lit(0).cast("long")
    turn_counts = df.groupBy("conv_id").count()
    long_convs = stage(
        turn_counts.where(col("count") > turns_per_part).select("conv_id")
    )
    if long_convs.isEmpty():
        return df.withColumn("part", first_part)

    # Break ties between duplicate turns by input partition ID, which is stable across task retries.
    tagged = df.withColumn("origin", spark_partition_id())
    numbered = with_position(
        lookup_join(tagged, long_convs, ["conv_id"], "semi"), tagged.columns
    )
    start_positions = stage(
        numbered.groupBy("conv_id").agg(F.min("position").alias("first"))
    )
    part = floor((col("position") - col("first")) / turns_per_part)
    multi_part = lookup_join(numbered, start_positions, ["conv_id"]).select(
        "conv_id", "turn", part
    )
    single_part = lookup_join(df, long_convs, ["conv_id"], "anti")
    return single_part.withColumn("part", first_part).union(multi_part)


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, parts in groupby(iter_rows(batches), itemgetter("conv_id")):
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        n_turns = loss_chars = n_chars = 0
        for part in parts:
            turns_hash.update(part["said"].encode())
            loss_hash.update(part["learned"].encode())
            n_turns += part["n_turns"]
            loss_chars += len(part["learned"])
            n_chars += part["formatted_chars"]
        yield conv_id, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars


def _map_to_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    schema: pa.Schema,
) -> DataFrame:
    return df.mapInArrow(
        lambda batches: iter_batches(func(batches), schema), from_arrow_schema(schema)
    )
