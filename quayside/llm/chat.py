"""Format canonical chat turns as training text with a loss mask, and parse that text back."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from quayside.llm.frames import column

_SPAN_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])
_PARTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "part": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(_SPAN_TYPE),
        "n_unmapped": pa.int64(),
        "complete": pa.bool_(),
    }
)
_DIGEST_TYPE = pa.struct(
    {
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)
_DIGESTS_SCHEMA = pa.schema([_PARTS_SCHEMA.field("conv_id"), *_DIGEST_TYPE])
_PARTS_OR_DIGESTS_SCHEMA = _PARTS_SCHEMA.append(pa.field("digest", _DIGEST_TYPE))


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders each turn as ``{begin}{role}\n{text}{end}\n``.

    Markers inside a role or text are always escaped, as ``\[`` and ``\]``. Backslashes are
    doubled, and a newline within a role is escaped as ``\n``.
    """

    begin: str = "<turn>"
    end: str = "</turn>"
    trained_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        # Such tags cannot be formed accidentally by joining text to an escape or another marker.
        is_tag = partial(re.fullmatch, r"<[^<>\\\n]+>")
        if self.begin == self.end or not (is_tag(self.begin) and is_tag(self.end)):
            raise ValueError("markers must be two different tags in angle brackets")

    def escape(self, text: str) -> str:
        return (
            text.replace("\\", r"\\")
            .replace(self.begin, r"\[")
            .replace(self.end, r"\]")
        )

    def unescape(self, text: str) -> str:
        replacements = {"\\": "\\", "[": self.begin, "]": self.end, "n": "\n"}
        return re.sub(r"\\(.)", lambda match: replacements[match[1]], text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as a tuple of prefix, escaped text and suffix."""
        escaped_role = self.escape(role).replace("\n", r"\n")
        return f"{self.begin}{escaped_role}\n", self.escape(text), f"{self.end}\n"

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Parse rendered turns into ``(role, text)`` pairs."""
        for turn in formatted.split(f"{self.end}\n")[:-1]:
            role, _, text = turn.removeprefix(self.begin).partition("\n")
            yield self.unescape(role), self.unescape(text)


def format_conversations(
    records: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    key: str = "conv_id",
    position: str = "turn",
    section_records: int = 1024,
    part_chars: int = 1 << 20,
) -> DataFrame:
    """Render the ``turns`` of each conversation's records, ordered by ``position``.

    The output columns are ``conv_id``, ``section``, ``part``, ``text``, ``loss_spans``,
    ``n_unmapped`` and ``complete``. The spans are the code point ranges of ``text`` to train on:
    the escaped texts of the trained roles.

    A typical conversation produces one ``complete`` row in section 0. A very large one is
    partitioned across tasks in sections of ``section_records`` positions, and split at record
    boundaries into parts of about ``part_chars`` characters. To reconstruct its text, concatenate
    its rows ordered by section and part.

    Null positions sort last. Ties are broken by role and text, and duplicate records are kept.
    Null ids form one conversation. Null roles and texts are treated as empty, and records with null
    ``turns`` are counted in ``n_unmapped``.
    """
    position_col = F.coalesce(
        column(position).cast("bigint"), F.lit(2**63 - 1)
    ).alias("position")
    turns_df = records.select(
        column(key).cast("bigint").alias("conv_id"), position_col, "turns"
    )
    turns_df = turns_df.withColumn(
        "section", F.expr(f"position DIV {section_records:d}")
    )
    # A sentinel row with a null position in section 0 marks a conversation with other sections.
    sentinels_df = (
        turns_df.where("section != 0").selectExpr("conv_id", "0L AS section").distinct()
    )

    def render_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sections = groupby(_iter_rows(batches), itemgetter("conv_id", "section"))
        parts = (
            (conv_id, section, part_index, *part.values())
            for (conv_id, section), section_rows in sections
            for part_index, part in enumerate(
                _parts(section_rows, section, template, part_chars)
            )
        )
        return _to_record_batches(parts, _PARTS_SCHEMA, rows=64)

    return (
        turns_df.unionByName(sentinels_df, allowMissingColumns=True)
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "position", "turns")
        .mapInArrow(render_partition, from_arrow_schema(_PARTS_SCHEMA))
    )


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse and hash formatted conversations to verify that turns and loss masks round-trip.

    ``turns_sha256`` hashes each role and text, both followed by a newline. ``loss_chars`` and
    ``loss_sha256`` are the length and hash of the unescaped text covered by the loss spans.

    Complete rows are hashed before the shuffle. SHA-256 is sequential, so the parts of any other
    conversation are shuffled to a single task, which streams through them one at a time.
    """

    def digest_complete_rows(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def to_digest_row(part: dict) -> dict:
            return {
                "conv_id": part["conv_id"],
                "digest": _compute_digest([part], template),
            }

        rows = (
            to_digest_row(part) if part["complete"] else part
            for part in _iter_rows(batches)
        )
        return _to_record_batches(rows, _PARTS_OR_DIGESTS_SCHEMA, rows=64)

    def finalize_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = groupby(_iter_rows(batches), itemgetter("conv_id"))
        digests = (
            (conv_id, *_compute_digest(parts, template))
            for conv_id, parts in conversations
        )
        return _to_record_batches(digests, _DIGESTS_SCHEMA, rows=10_000)

    return (
        formatted_df.select(*_PARTS_SCHEMA.names)
        .mapInArrow(digest_complete_rows, from_arrow_schema(_PARTS_OR_DIGESTS_SCHEMA))
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section", "part")
        .mapInArrow(finalize_digests, from_arrow_schema(_DIGESTS_SCHEMA))
    )


@dataclass
class _PartBuilder:
    pieces: list[str] = field(default_factory=list)
    loss_spans: list[tuple[int, int]] = field(default_factory=list)
    length: int = 0
    records: int = 0
    unmapped: int = 0
    complete: bool = False

    def values(self) -> tuple:
        return "".join(self.pieces), self.loss_spans, self.unmapped, self.complete

    def add(self, role: str, text: str, template: ChatTemplate) -> None:
        prefix, body, suffix = template.render(role, text)
        start = self.length + len(prefix)
        if role in template.trained_roles:
            self.loss_spans.append((start, start + len(body)))
        self.pieces += prefix, body, suffix
        self.length = start + len(body) + len(suffix)


def _parts(
    records: Iterable[dict], section: int, template: ChatTemplate, part_chars: int
) -> Iterator[_PartBuilder]:
    part = _PartBuilder(complete=section == 0)
    for record in records:
        if record["position"] is None:
            part.complete = False
            continue
        if part.length >= part_chars:
            yield replace(part, complete=False)
            part = _PartBuilder()
        part.records += 1
        part.unmapped += record["turns"] is None
        for turn in filter(None, record["turns"] or ()):
            part.add(turn["role"] or "", turn["text"] or "", template)
    if part.records:
        yield part


def _compute_digest(
    parts: Iterable[dict], template: ChatTemplate
) -> tuple[int, str, int, str, int]:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        if precomputed := part.get("digest"):
            return tuple(precomputed.values())
        formatted_chars += len(part["text"])
        for role, text in template.parse(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            n_turns += 1
        for span in part["loss_spans"]:
            loss_text = template.unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            loss_chars += len(loss_text)
    return (
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (row.as_py() for batch in batches for row in batch.to_struct_array())


def _to_record_batches(
    values: Iterable, schema: pa.Schema, rows: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batched(values, rows):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, pa.struct(schema)))
