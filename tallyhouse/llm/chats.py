"""Normalize chat records of various layouts into canonical turns, and format them as text with a loss mask.

A record's fingerprint is a hash of its nested field paths. It selects a layout: a declarative mapping
from fields to turns. Only built-in Spark functions are used, so no Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NullType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tallyhouse.operators.ordered import running_sum, scan

# Maximum nesting depth of a field path, as in messages[].content[].text.
MAX_PATH_DEPTH = 3

# Maps the role aliases found in message lists to canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}

_VARIANT_COMPATIBLE_TYPES = (
    "string",
    "boolean",
    "binary",
    "date",
    "timestamp",
    "timestamp_ntz",
    "variant",
)


def _get_variant_field(value: Column, name: str, target_type: str = "string") -> Column:
    return F.try_variant_get(value, f"$.{name}", target_type)


def _build_turn(number: Column, role: Column, text: Column) -> Column:
    role = F.coalesce(role, F.lit(""))
    text = F.coalesce(text, F.lit(""))
    return F.struct(
        number.cast("bigint").alias("number"), role.alias("role"), text.alias("text")
    )


@dataclass(frozen=True)
class FixedRoleRule:
    """Builds one turn with a fixed role by joining the non-empty ``fields`` with a blank line."""

    role: str
    fields: Sequence[str]
    optional: bool = False

    @property
    def paths(self) -> list[str]:
        return [] if self.optional else [self.fields[0]]

    def turns(self, record: Column) -> Column:
        text = F.concat_ws(
            "\n\n",
            *[
                F.nullif(_get_variant_field(record, name), F.lit(""))
                for name in self.fields
            ],
        )
        turns = F.array(_build_turn(F.lit(None), F.lit(self.role), text))
        return (
            F.filter(turns, lambda turn: turn["text"] != "") if self.optional else turns
        )


@dataclass(frozen=True)
class TurnListRule:
    """Builds one turn per element of the array ``field``. If ``part`` is set, text parts are concatenated."""

    field: str
    role: str
    text: str
    part: str | None = None

    @property
    def paths(self) -> list[str]:
        names = [
            self.role,
            self.text,
            *([f"{self.text}[].{self.part}"] if self.part else []),
        ]
        return [f"{self.field}[].{name}" for name in names]

    def turns(self, record: Column) -> Column:
        role_map = F.create_map(*map(F.lit, chain.from_iterable(ROLE_ALIASES.items())))

        def message_to_turn(message: Column) -> Column:
            role = _get_variant_field(message, self.role)
            text = _get_variant_field(message, self.text)
            if self.part:
                parts = F.transform(
                    _get_variant_field(message, self.text, "array<variant>"),
                    lambda part: _get_variant_field(part, self.part),
                )
                text = F.coalesce(F.array_join(parts, ""), text)
            return _build_turn(
                F.lit(None), F.coalesce(F.try_element_at(role_map, role), role), text
            )

        return F.transform(
            _get_variant_field(record, self.field, "array<variant>"), message_to_turn
        )


@dataclass(frozen=True)
class NumberedTurnRule:
    """Treats the record as a single turn that carries its own turn number within the conversation."""

    number: str
    role: str
    text: str

    @property
    def paths(self) -> list[str]:
        return [self.number, self.role, self.text]

    def turns(self, record: Column) -> Column:
        return F.array(
            _build_turn(
                _get_variant_field(record, self.number, "bigint"),
                _get_variant_field(record, self.role),
                _get_variant_field(record, self.text),
            )
        )


@dataclass(frozen=True)
class ChatLayout:
    """An ordered list of rules that extract the turns from a record."""

    name: str
    rules: Sequence[FixedRoleRule | TurnListRule | NumberedTurnRule]

    @property
    def paths(self) -> list[str]:
        return sorted({path for rule in self.rules for path in rule.paths})

    @property
    def is_one_turn(self) -> bool:
        return any(isinstance(rule, NumberedTurnRule) for rule in self.rules)


_SYSTEM_PROMPT_RULE = FixedRoleRule(
    "system", ["system", "system_prompt"], optional=True
)

STANDARD_LAYOUTS = (
    ChatLayout("turn_rows", [NumberedTurnRule("turn", "role", "text")]),
    ChatLayout(
        "message_parts",
        [_SYSTEM_PROMPT_RULE, TurnListRule("messages", "role", "content", part="text")],
    ),
    ChatLayout(
        "messages", [_SYSTEM_PROMPT_RULE, TurnListRule("messages", "role", "content")]
    ),
    ChatLayout(
        "from_value",
        [_SYSTEM_PROMPT_RULE, TurnListRule("conversations", "from", "value")],
    ),
    ChatLayout(
        "instruction_output",
        [
            _SYSTEM_PROMPT_RULE,
            FixedRoleRule("user", ["instruction", "input"]),
            FixedRoleRule("assistant", ["output"]),
        ],
    ),
    ChatLayout(
        "instruction_response",
        [
            _SYSTEM_PROMPT_RULE,
            FixedRoleRule("user", ["instruction", "context"]),
            FixedRoleRule("assistant", ["response"]),
        ],
    ),
    ChatLayout(
        "prompt_completion",
        [
            _SYSTEM_PROMPT_RULE,
            FixedRoleRule("user", ["prompt"]),
            FixedRoleRule("assistant", ["completion"]),
        ],
    ),
    ChatLayout(
        "prompt_response",
        [
            _SYSTEM_PROMPT_RULE,
            FixedRoleRule("user", ["prompt"]),
            FixedRoleRule("assistant", ["response"]),
        ],
    ),
    ChatLayout(
        "question_answer",
        [
            _SYSTEM_PROMPT_RULE,
            FixedRoleRule("user", ["question"]),
            FixedRoleRule("assistant", ["answer"]),
        ],
    ),
)


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``turn_start``, the role, ``role_end``, the text and ``turn_end``.

    Roles and texts are escaped so that they cannot terminate or inject a turn: a backslash is inserted
    after the first character of these markers and of the ``reserved`` strings, and backslashes are doubled.
    """

    turn_start: str = "<|"
    role_end: str = "|>\n"
    turn_end: str = "</s>\n"
    reserved: Sequence[str] = ("<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
    loss_roles: Sequence[str] = ("assistant",)
    loss_on_turn_end: bool = False

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string needs two characters besides white space, and no backslash"
            )

    @property
    def controls(self) -> list[str]:
        return [
            marker.strip()
            for marker in (
                self.turn_start,
                self.role_end,
                self.turn_end,
                *self.reserved,
            )
        ]

    def escape(self, text: Column | str) -> Column:
        control_patterns = [
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        ]
        return F.regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\")

    def unescape(self, text: Column | str) -> Column:
        return F.regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into an array of ``role`` and ``text`` structs."""

        def parse_turn(segment: Column) -> Column:
            content = F.substr(segment, F.lit(len(self.turn_start) + 1))
            role_and_text = F.split(content, re.escape(self.role_end), 2)
            return F.struct(
                self.unescape(role_and_text[0]).alias("role"),
                self.unescape(role_and_text[1]).alias("text"),
            )

        return F.transform(
            F.array_remove(F.split(formatted, re.escape(self.turn_end)), ""), parse_turn
        )

    def under_mask(self, formatted: Column | str, spans: Column | str) -> Column:
        """Return an array with the unescaped text of each span."""

        def extract_spans(encoded: Column) -> Column:
            return F.transform(
                spans,
                lambda span: F.substr(
                    encoded, span["first_byte"] + 1, span["bytes"]
                ).cast("string"),
            )

        # Wrapping the text in a single-element array makes Spark encode it once instead of once per span.
        return F.transform(
            F.transform(F.array(F.encode(formatted, "UTF-8")), extract_spans)[0],
            lambda text: self.unescape(text),
        )


def fingerprint_records(
    records: DataFrame,
    id_column: str = "conv_id",
    json_column: str | None = None,
    layouts: Sequence[ChatLayout] = STANDARD_LAYOUTS,
) -> DataFrame:
    """Return ``conv_id``, ``record`` (a variant), ``paths``, ``fingerprint`` and ``layout`` for each record.

    The record is parsed from ``json_column`` if given, and otherwise built from the non-id columns.
    ``paths`` lists only non-null fields, except that the fields of a single-turn layout count as a group.
    The layout is looked up by the hash of the paths that any layout requires. On a miss, it falls back to
    the first layout whose fields are all non-null, then to the first whose fields are all present, even
    if null. If nothing matches, as with malformed JSON, the layout is null.
    """
    if json_column:
        record = F.try_parse_json(F.col(json_column))
    else:
        record = _to_variant(
            [field for field in records.schema if field.name != id_column]
        )
    parsed_df = records.select(
        F.col(id_column).alias("conv_id"), record.alias("record")
    )
    parsed_df = parsed_df.withColumn(
        "fields", _collect_field_paths(F.col("record"), F.lit(""), MAX_PATH_DEPTH)
    )
    non_null_paths = F.filter("fields", lambda field: field["is_filled"])["path"]
    paths = non_null_paths
    for turn_paths in (F.lit(layout.paths) for layout in layouts if layout.is_one_turn):
        with_turn_paths = F.array_union(
            paths, F.array_intersect("fields.path", turn_paths)
        )
        paths = F.when(
            F.arrays_overlap(non_null_paths, turn_paths), with_turn_paths
        ).otherwise(paths)
    parsed_df = parsed_df.withColumn("paths", F.sort_array(paths))

    def find_first_layout(paths: Column) -> Column:
        matches = [
            F.when(F.size(F.array_except(F.lit(layout.paths), paths)) == 0, layout.name)
            for layout in layouts
        ]
        return F.coalesce(*matches)

    required_paths = F.lit(
        sorted({path for layout in layouts for path in layout.paths})
    )
    layout_by_hash = F.create_map(
        *chain.from_iterable(
            (F.xxhash64(F.lit(layout.paths)), F.lit(layout.name)) for layout in layouts
        )
    )
    exact_match = F.try_element_at(
        layout_by_hash, F.xxhash64(F.array_intersect(required_paths, "paths"))
    )
    layout = F.coalesce(
        exact_match,
        find_first_layout(F.col("paths")),
        find_first_layout(F.col("fields.path")),
    )
    return parsed_df.select(
        "conv_id",
        "record",
        "paths",
        F.xxhash64("paths").alias("fingerprint"),
        layout.alias("layout"),
    )


def _to_variant(fields: Sequence[StructField]) -> Column:
    """Pack the columns into one variant, skipping unsupported types, which no layout can use anyway."""
    columns = []
    for field in fields:
        column = F.col("`{}`".format(field.name.replace("`", "``")))
        if isinstance(field.dataType, NullType):
            columns.append(column.cast("string").alias(field.name))
        elif _is_variant_compatible(field.dataType):
            columns.append(column)
    return F.to_variant_object(F.struct(*columns))


def _is_variant_compatible(data_type: DataType) -> bool:
    if isinstance(data_type, StructType):
        return all(_is_variant_compatible(field.dataType) for field in data_type)
    if isinstance(data_type, MapType):
        return isinstance(data_type.keyType, StringType) and _is_variant_compatible(
            data_type.valueType
        )
    if isinstance(data_type, ArrayType):
        return _is_variant_compatible(data_type.elementType)
    return (
        isinstance(data_type, NumericType)
        or data_type.typeName() in _VARIANT_COMPATIBLE_TYPES
    )


def _collect_field_paths(value: Column, prefix: Column, depth: int) -> Column:
    """Recursively collect the distinct ``path`` and ``is_filled`` structs for an object's fields."""

    def expand_field(field: Column) -> Column:
        path = F.concat(prefix, field["key"])
        child = field["value"]
        field_entry = F.array(
            F.struct(path.alias("path"), (~F.is_variant_null(child)).alias("is_filled"))
        )
        if depth == 1:
            return field_entry
        elements = F.coalesce(
            F.try_variant_get(child, "$", "array<variant>"), F.array()
        )
        element_paths = F.transform(
            elements,
            lambda element: _collect_field_paths(
                element, F.concat(path, F.lit("[].")), depth - 1
            ),
        )
        return F.concat(
            field_entry,
            F.flatten(element_paths),
            _collect_field_paths(child, F.concat(path, F.lit(".")), depth - 1),
        )

    fields = F.coalesce(
        F.map_entries(F.try_variant_get(value, "$", "map<string, variant>")), F.array()
    )
    return F.array_distinct(F.flatten(F.transform(fields, expand_field)))


def normalize_turns(
    records: DataFrame,
    id_column: str = "conv_id",
    json_column: str | None = None,
    layouts: Sequence[ChatLayout] = STANDARD_LAYOUTS,
) -> DataFrame:
    """Explode records into one row per turn: ``conv_id``, ``layout``, ``turn``, ``role`` and ``text``.

    Null roles and texts become empty strings, and duplicate records produce duplicate turns. Records with
    an unknown layout are dropped; use ``fingerprint_records`` to find them. Unmapped fields are ignored.
    """
    turns_by_layout = [
        F.when(
            F.col("layout") == layout.name,
            F.concat(*[rule.turns(F.col("record")) for rule in layout.rules]),
        )
        for layout in layouts
    ]
    turns = fingerprint_records(records, id_column, json_column, layouts).select(
        "conv_id",
        "layout",
        F.posexplode(F.coalesce(*turns_by_layout)).alias("place", "said"),
    )
    single_turn_layouts = [layout.name for layout in layouts if layout.is_one_turn]
    turn_number = F.when(
        F.col("layout").isin(single_turn_layouts), F.col("said.number")
    ).otherwise(F.col("place"))
    return turns.select(
        "conv_id", "layout", turn_number.alias("turn"), "said.role", "said.text"
    )


def format_chats(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(), part_chars: int = 1 << 22
) -> DataFrame:
    """Render each conversation, returning ``conv_id``, ``part``, ``formatted`` and ``loss_spans``.

    Each span locates the text of a turn included in the loss, zero-based, in code points (``start``,
    ``length``) and UTF-8 bytes (``first_byte``, ``bytes``). To keep rows small enough for a task,
    conversations longer than ``part_chars`` are split at turn boundaries into parts with increasing
    numbers. All other conversations have only part 0.

    Turns are ordered by ``turn`` (nulls last), then by role and text, and duplicates are kept. Null roles
    and texts become empty strings, and null ids form one conversation. Empty input gives empty output,
    and other columns are ignored.
    """
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turns = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    turns = turns.withColumns(
        {
            "head": F.concat(
                F.lit(template.turn_start),
                template.escape("role"),
                F.lit(template.role_end),
            ),
            "body": F.concat(template.escape("text"), F.lit(template.turn_end)),
        }
    )
    n_chars = F.length("head") + F.length("body")
    n_bytes = F.octet_length("head") + F.octet_length("body")
    sort_keys = [F.isnull("turn"), "turn", "role", "text"]
    offsets_df = scan(
        turns,
        ["conv_id"],
        sort_keys,
        chars_so_far=running_sum(n_chars),
        bytes_so_far=running_sum(n_bytes),
    )

    masked_suffix = "" if template.loss_on_turn_end else template.turn_end
    rendered_turn = F.struct(
        (F.col("chars_so_far") - n_chars).alias("chars_before"),
        (F.col("bytes_so_far") - n_bytes).alias("bytes_before"),
        F.col("role").isin(*template.loss_roles).alias("is_trained"),
        "head",
        "body",
    )
    part = F.floor((F.col("chars_so_far") - n_chars) / part_chars).alias("part")
    parts_df = offsets_df.groupBy("conv_id", part).agg(
        F.sort_array(F.collect_list(rendered_turn)).alias("turns")
    )

    def build_loss_span(turn: Column) -> Column:
        first_turn = F.col("turns")[0]
        fields = {
            "start": turn["chars_before"]
            - first_turn["chars_before"]
            + F.length(turn["head"]),
            "length": F.length(turn["body"]) - len(masked_suffix),
            "first_byte": turn["bytes_before"]
            - first_turn["bytes_before"]
            + F.octet_length(turn["head"]),
            "bytes": F.octet_length(turn["body"]) - len(masked_suffix.encode()),
        }
        return F.struct(
            *[value.cast("int").alias(name) for name, value in fields.items()]
        )

    turn_texts = F.transform("turns", lambda turn: F.concat(turn["head"], turn["body"]))
    return parts_df.select(
        "conv_id",
        "part",
        F.array_join(turn_texts, "").alias("formatted"),
        F.transform(
            F.filter("turns", lambda turn: turn["is_trained"]), build_loss_span
        ).alias("loss_spans"),
    )
