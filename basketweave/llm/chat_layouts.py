"""Normalize chat records to canonical turns, detecting each layout by schema fingerprint.

A record's fingerprint is the hash of its nested field paths, such as ``messages[].role``. Each
distinct fingerprint is resolved once to the most specific matching :class:`Layout`. Layouts are
declarative and compile to built-in Spark expressions, so a table with mixed layouts is converted
in a single pass without a shuffle.
"""

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    from_json,
    isnull,
    lit,
    octet_length,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from basketweave.llm.batches import limit_arrow_batch_size, encode_utf8
from basketweave.llm.frames import record, with_struct_fields
from basketweave.llm.text import bind_once, null_to_empty
from basketweave.operators.ordering import with_exclusive_prefix_sum
from basketweave.staging import join_staged_table, stage

_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}
# Per-turn overhead on top of role and text, so that empty turns also count towards part size.
_TURN_BYTES = 64


@dataclass(frozen=True)
class Turn:
    """Maps the field at ``path`` to one turn of ``role``, with any ``context`` after a blank line.

    An ``optional`` turn is omitted if its field is missing or empty.
    """

    role: str
    path: str
    context: str | None = None
    optional: bool = False

    def reads(self) -> list[str]:
        return [self.path, self.context] if self.context else [self.path]

    def requires(self) -> list[str]:
        return [] if self.optional else [self.path]

    def turns(self, parsed: Column) -> Column:
        values = (_at(parsed, path) for path in self.reads())
        text = concat_ws("\n\n", *(when(value != "", value) for value in values))
        turn_array = array(record(role=lit(self.role), text=text))
        return (
            F.filter(turn_array, lambda turn: turn["text"] != "")
            if self.optional
            else turn_array
        )


@dataclass(frozen=True)
class TurnList:
    """Maps each element of the list at ``path`` to a turn, using its ``role`` and ``text`` fields.

    ``roles`` maps source role names to canonical ones. If ``part`` is set, the text may also be a
    list of objects with that field.
    """

    path: str
    role: str
    text: str
    roles: Mapping[str, str] = field(default_factory=dict)
    part: str | None = None

    def reads(self) -> list[str]:
        return [f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"]

    def requires(self) -> list[str]:
        return self.reads() + (
            [f"{self.path}[].{self.text}[].{self.part}"] if self.part else []
        )

    def turns(self, parsed: Column) -> Column:
        def build_turn(element: Column) -> Column:
            role = _at(element, self.role)
            text = _at(element, self.text)
            role_cases = (
                when(role == alias, canonical)
                for alias, canonical in self.roles.items()
            )
            if self.part:
                parts = from_json(
                    text, ArrayType(_schema([self.part])), _UNLIMITED_STRING_OPTIONS
                )
                joined = concat_ws("", parts[self.part])
                text = when(text.startswith("[") & (joined != ""), joined).otherwise(
                    text
                )
            return record(
                role=coalesce(*role_cases, role, lit("")), text=null_to_empty(text)
            )

        return transform(_at(parsed, self.path), build_turn)


@dataclass(frozen=True)
class Layout:
    """A named record format, defined by the ordered sources of its turns."""

    name: str
    sources: Sequence[Turn | TurnList]

    def requires(self) -> set[str]:
        return {path for source in self.sources for path in source.requires()}

    def turns(self, raw_json: Column) -> Column:
        schema = _schema(path for source in self.sources for path in source.reads())
        return bind_once(
            from_json(raw_json, schema, _UNLIMITED_STRING_OPTIONS),
            lambda parsed: concat(*(source.turns(parsed) for source in self.sources)),
        )


def _make_qa_layout(question: str, answer: str, context: str | None = None) -> Layout:
    sources = [_SYSTEM_TURN, Turn("user", question, context), Turn("assistant", answer)]
    return Layout(f"{question}_{answer}", sources)


_SYSTEM_TURN = Turn("system", "system", optional=True)
_ROLE_ALIASES = {"human": "user", "gpt": "assistant", "bot": "assistant"}

LAYOUTS = (
    Layout("turns", [TurnList("turns", "role", "text")]),
    Layout("messages", [_SYSTEM_TURN, TurnList("messages", "role", "content")]),
    Layout(
        "message_parts",
        [_SYSTEM_TURN, TurnList("messages", "role", "content", part="text")],
    ),
    Layout(
        "speakers",
        [_SYSTEM_TURN, TurnList("conversations", "from", "value", _ROLE_ALIASES)],
    ),
    _make_qa_layout("instruction", "output", context="input"),
    _make_qa_layout("instruction", "response", context="context"),
    _make_qa_layout("prompt", "completion"),
    _make_qa_layout("prompt", "response"),
    _make_qa_layout("question", "answer", context="context"),
)


def with_json_record(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON ``record`` column, for typed data with one conversation per row."""
    return df.withColumn("record", to_json(struct("*")))


def collect_turns(df: DataFrame) -> DataFrame:
    """Aggregate rows of ``turn``, ``role`` and ``text`` into a ``turns`` array per ``conv_id``.

    Turns are sorted by number (nulls last), then by role and text. Null roles and texts become
    empty strings, duplicates are kept, and rows with a null id form one conversation. Other columns
    are ignored. Each conversation must fit in one value; use :func:`collect_turns_in_parts` for
    conversations of unbounded length.
    """
    return _collect_sorted_turns(df.select("conv_id", _sortable_turn()), "conv_id")


def collect_turns_in_parts(df: DataFrame, part_bytes: int = 2**18) -> DataFrame:
    """Like :func:`collect_turns`, but split conversations over ``part_bytes`` at turn boundaries.

    Each part exceeds that size by at most one turn. ``part`` gives their order and is null for an
    unsplit conversation. Turn offsets come from a range sort, so even a single conversation is
    spread across tasks. Concatenating the formatted parts gives the formatted conversation.
    """
    size = (
        octet_length(null_to_empty("role"))
        + octet_length(null_to_empty("text"))
        + _TURN_BYTES
    )
    # Wrap the id in an array to get a null-safe join key.
    turns_df = df.select(
        "conv_id", array("conv_id").alias("key"), _sortable_turn(), size.alias("size")
    )
    sizes_df = turns_df.groupBy("key").agg(F.sum("size").alias("size"))
    oversized_keys = stage(sizes_df.where(col("size") > part_bytes).select("key"))
    within_limit_df = (
        join_staged_table(turns_df, oversized_keys, ["key"], "left_anti")
        if oversized_keys.rows
        else turns_df
    )
    unsplit_df = _collect_sorted_turns(within_limit_df, "conv_id").withColumn(
        "part", lit(None).cast("long")
    )
    if not oversized_keys.rows:
        return unsplit_df
    offsets_df = with_exclusive_prefix_sum(
        join_staged_table(turns_df, oversized_keys, ["key"], "left_semi"),
        ["key", "placed"],
        "size",
    )
    split_df = offsets_df.withColumn("part", expr(f"total_before div {part_bytes}"))
    return unsplit_df.unionByName(_collect_sorted_turns(split_df, "conv_id", "part"))


def normalize_turns(df: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add the ``fingerprint``, ``layout`` and ``turns`` (role and text) of each JSON ``record``.

    The matching layout with the most required paths is used, with ties broken by list order. Extra
    fields are allowed. Unmatched records get a null layout and null turns; null or invalid JSON
    records also get a null fingerprint. Null roles and texts become empty strings, and texts are
    not truncated. Rows are independent, so duplicates and empty inputs need no special handling.
    Existing columns with the output names are overwritten; all others are preserved.
    """
    limit_arrow_batch_size(df.sparkSession)
    requirements = [(layout.name, layout.requires()) for layout in layouts]
    requirements.sort(key=lambda entry: -len(entry[1]))

    @arrow_udf("fingerprint STRING, layout STRING")
    def detect_layout_udf(batch: pa.Array) -> pa.Array:
        layout_cache, fingerprints = {None: None}, []
        for raw_json in batch.to_pylist():
            try:
                paths = set(_field_paths(json.loads(raw_json.decode(errors="replace"))))
            except (ValueError, RecursionError):
                fingerprints.append(None)
                continue
            fingerprints.append(
                xxhash.xxh64_hexdigest(json.dumps(sorted(paths)).encode())
            )
            if fingerprints[-1] not in layout_cache:
                layout_cache[fingerprints[-1]] = next(
                    (name for name, required in requirements if required <= paths), None
                )
        columns = (
            pa.array(v, pa.string())
            for v in (fingerprints, [layout_cache[fp] for fp in fingerprints])
        )
        return pa.StructArray.from_arrays(list(columns), ["fingerprint", "layout"])

    layout_cases = (
        when(col("layout") == layout.name, layout.turns(col("record")))
        for layout in layouts
    )
    detected_df = with_struct_fields(df, detect_layout_udf(encode_utf8("record")))
    return detected_df.withColumn("turns", coalesce(*layout_cases))


def _sortable_turn() -> Column:
    """Build a struct for the row's turn that sorts in conversation order."""
    message = record(role=null_to_empty("role"), text=null_to_empty("text"))
    return record(unnumbered=isnull("turn"), number=col("turn"), spoken=message).alias(
        "placed"
    )


def _collect_sorted_turns(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        sort_array(collect_list("placed"))["spoken"].alias("turns")
    )


def _field_paths(value: object, prefix: str = "") -> Iterator[str]:
    if isinstance(value, dict):
        for name, child in value.items():
            escaped_name = name.replace(".", r"\.").replace("[", r"\[")
            path = f"{prefix}.{escaped_name}" if prefix else escaped_name
            yield path
            yield from _field_paths(child, path)
    elif isinstance(value, list):
        for element in value:
            yield from _field_paths(element, f"{prefix}[]")


def _schema(paths: Iterable[str]) -> StructType:
    """Build a schema containing only ``paths``, with string leaf fields."""
    child_paths = defaultdict(list)
    for path in paths:
        head, *rest = path.split(".", 1)
        child_paths[head] += rest
    schema = StructType()
    for head, rest in child_paths.items():
        dtype = _schema(rest) if rest else StringType()
        schema.add(
            head.removesuffix("[]"), ArrayType(dtype) if head.endswith("[]") else dtype
        )
    return schema


def _at(value: Column, path: str) -> Column:
    return reduce(lambda parent, name: parent[name], path.split("."), value)
