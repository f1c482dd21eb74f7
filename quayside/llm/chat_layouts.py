"""Normalize chat records with different layouts into canonical turns, by schema fingerprint.

A record's fingerprint is the hash of its nested field paths, such as ``messages[].role``. It does
not depend on values, field order or list lengths. Each fingerprint maps to a ``ChatLayout``, which
declares where the turns are. Supporting a new format only requires a new layout definition.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StringType

from quayside.llm.arrays import rebatch_texts
from quayside.llm.frames import column, expand_struct

_TURN_TYPE = pa.struct([("role", pa.string()), ("text", pa.string())])
_CONVERTED_TYPE = pa.struct(
    [
        ("fingerprint", pa.string()),
        ("layout", pa.string()),
        ("turns", pa.list_(_TURN_TYPE)),
    ]
)

_FINGERPRINT_CACHE_SIZE = 100_000


@dataclass(frozen=True)
class FieldSource:
    """Extracts one turn with a fixed ``role`` from ``paths``, or none if all values are null."""

    role: str
    paths: Sequence[str]

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        if values := [
            v
            for path in self.paths
            for v in _get_scalar_values(record, path)
            if v is not None
        ]:
            yield self.role, _join_texts(values)


@dataclass(frozen=True)
class MessageSource:
    """Extracts one turn per object at path ``each``; ``role`` and ``texts`` are relative paths."""

    each: str
    role: str
    texts: Sequence[str]
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def paths(self) -> list[str]:
        return [
            f"{self.each}.{path}".removeprefix(".") for path in (self.role, *self.texts)
        ]

    def turns(self, record: object) -> Iterator[tuple[str, str]]:
        for message in _resolve_path(record, self.each):
            if isinstance(message, dict):
                role = _join_texts(_get_scalar_values(message, self.role))
                texts = [
                    value
                    for path in self.texts
                    for value in _get_scalar_values(message, path)
                ]
                yield self.aliases.get(role, role), _join_texts(texts)


@dataclass(frozen=True)
class ChatLayout:
    """A chat format, defined by the ordered ``sources`` of a record's turns.

    A layout matches a record that has at least one source path. Turns from the ``preamble`` come
    first, but its paths do not count towards a match.
    """

    name: str
    sources: Sequence[FieldSource | MessageSource]
    preamble: Sequence[FieldSource] = (
        FieldSource("system", ["system", "system_prompt"]),
    )

    def paths_read(self, paths: set[str]) -> int:
        return len(
            paths.intersection(path for source in self.sources for path in source.paths)
        )

    def turns(self, record: object) -> list[tuple[str, str]]:
        return [
            turn
            for source in (*self.preamble, *self.sources)
            for turn in source.turns(record)
        ]


# Maps alternative speaker names to canonical roles.
_ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

LAYOUTS = (
    ChatLayout(
        "messages", [MessageSource("messages[]", "role", ["content", "content[].text"])]
    ),
    ChatLayout(
        "message_list", [MessageSource("[]", "role", ["content", "content[].text"])]
    ),
    ChatLayout(
        "speakers", [MessageSource("conversations[]", "from", ["value"], _ROLE_ALIASES)]
    ),
    ChatLayout(
        "parts", [MessageSource("contents[]", "role", ["parts[].text"], _ROLE_ALIASES)]
    ),
    ChatLayout(
        "instruction",
        [
            FieldSource("user", ["instruction", "input", "context"]),
            FieldSource("assistant", ["output", "response"]),
        ],
    ),
    ChatLayout(
        "prompt",
        [
            FieldSource("user", ["prompt"]),
            FieldSource("assistant", ["completion", "response"]),
        ],
    ),
    ChatLayout(
        "question",
        [
            FieldSource("user", ["question"]),
            FieldSource("assistant", ["answer", "response"]),
        ],
    ),
    ChatLayout("single_turn", [MessageSource("", "role", ["text", "content"])]),
)


def normalize_turns(
    df: DataFrame,
    layouts: Sequence[ChatLayout] = LAYOUTS,
    pinned: Mapping[str, ChatLayout] | None = None,
    record: str = "record",
) -> DataFrame:
    """Add ``fingerprint``, ``layout`` and ``turns`` columns parsed from a JSON or struct column.

    Each fingerprint uses its ``pinned`` layout if it has one, otherwise the layout that matches the
    most paths (the first on a tie). Null roles and texts become empty strings, and multiple texts
    in one turn are joined with a blank line. No rows are dropped: ``layout`` and ``turns`` are null
    if no layout matches, and ``fingerprint`` is also null if the record is null or invalid JSON.
    """

    @F.arrow_udf(from_arrow_type(_CONVERTED_TYPE))
    def convert(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        converter = _LayoutConverter(layouts, dict(pinned or {}))
        for texts in rebatch_texts(batches):
            yield pa.array(
                [converter.convert(text) for text in texts.to_pylist()], _CONVERTED_TYPE
            )

    is_json = isinstance(df.schema[record].dataType, StringType)
    json_col = column(record) if is_json else F.to_json(column(record))
    return expand_struct(df, convert(F.make_valid_utf8(json_col)))


def count_by_layout(normalized_df: DataFrame) -> DataFrame:
    """Count records per fingerprint and layout, to identify schemas that still need a layout."""
    return normalized_df.groupBy("fingerprint", "layout").agg(
        F.count("*").alias("n_records")
    )


@dataclass
class _LayoutConverter:
    layouts: Sequence[ChatLayout]
    by_fingerprint: dict[str, ChatLayout | None]

    def convert(self, text: str | None) -> tuple:
        try:
            record = json.loads(text or "")
            paths = set(_iter_field_paths(record, ""))
        except (ValueError, RecursionError):
            return None, None, None
        fingerprint = xxhash.xxh64_hexdigest(json.dumps(sorted(paths)))
        layout = self._layout(fingerprint, paths)
        return fingerprint, layout and layout.name, layout and layout.turns(record)

    def _layout(self, fingerprint: str, paths: set[str]) -> ChatLayout | None:
        if fingerprint in self.by_fingerprint:
            return self.by_fingerprint[fingerprint]
        matching_layouts = (
            layout for layout in self.layouts if layout.paths_read(paths)
        )
        layout = max(
            matching_layouts, key=lambda layout: layout.paths_read(paths), default=None
        )
        if len(self.by_fingerprint) < _FINGERPRINT_CACHE_SIZE:
            self.by_fingerprint[fingerprint] = layout
        return layout


def _iter_field_paths(value: object, path: str) -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            yield from _iter_field_paths(child, f"{path}.{name}" if path else name)
    elif isinstance(value, list):
        for element in value:
            yield from _iter_field_paths(element, f"{path}[]")
    else:
        yield path


def _resolve_path(record: object, path: str) -> list:
    matches = [record]
    for segment in filter(None, path.replace("[]", ".[]").split(".")):
        if segment == "[]":
            matches = [
                element
                for value in matches
                if isinstance(value, list)
                for element in value
            ]
        else:
            matches = [
                value[segment]
                for value in matches
                if isinstance(value, dict) and segment in value
            ]
    return matches


def _get_scalar_values(record: object, path: str) -> list:
    return [
        value
        for value in _resolve_path(record, path)
        if not isinstance(value, dict | list)
    ]


def _join_texts(values: list) -> str:
    texts = (
        v if isinstance(v, str) else json.dumps(v)
        for v in values
        if v not in (None, "")
    )
    # JSON can contain unpaired surrogates, which cannot be encoded as UTF-8.
    return "\n\n".join(texts).encode(errors="replace").decode()
