"""Format canonical chat turns as training text with a loss mask, and parse it back into turns."""

import re
from dataclasses import dataclass
from itertools import accumulate, pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    concat,
    flatten,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    substring,
    substring_index,
    transform,
)

from basketweave.llm.frames import record, with_struct_fields
from basketweave.llm.text import bind_once, null_to_empty


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``turn_start``, role, ``text_start``, text and ``turn_end``.

    These markers and the ``reserved`` strings of other templates are escaped in roles and texts:
    a backslash is inserted after their first character, and literal backslashes are doubled.
    """

    turn_start: str = "<|turn|>"
    text_start: str = "<|text|>"
    turn_end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        markers = self.controls[:3]
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "a control string has two or more characters and no backslash"
            )
        suffixes = [
            marker[start:] for marker in markers for start in range(1, len(marker))
        ]
        has_nested = sum(a in b for a in markers for b in markers) > len(markers)
        if has_nested or any(
            marker.startswith(suffix) for marker in markers for suffix in suffixes
        ):
            raise ValueError(
                "markers that overlap could be completed by the text next to them"
            )

    @property
    def controls(self) -> tuple[str, ...]:
        return self.turn_start, self.text_start, self.turn_end, *self.reserved

    def escape(self, text: Column) -> Column:
        escaped = replace(null_to_empty(text), lit("\\"), lit("\\\\"))
        first_char_patterns = (
            f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in self.controls
        )
        return regexp_replace(escaped, "|".join(first_char_patterns), r"$0\\")

    @staticmethod
    def unescape(text: Column) -> Column:
        return regexp_replace(text, r"(?s)\\(.)", "$1")

    def parse(self, formatted: Column | str) -> Column:
        """Parse formatted text back into an array of turns."""

        def parse_turn(segment: Column) -> Column:
            body = substring(segment, len(self.turn_start) + 1, 2**31 - 1)
            role, text = (
                substring_index(body, self.text_start, side) for side in (1, -1)
            )
            return record(role=self.unescape(role), text=self.unescape(text))

        segments = split(formatted, re.escape(self.turn_end))
        return transform(F.filter(segments, lambda segment: segment != ""), parse_turn)

    def trained_text(self, formatted: Column | str, loss_mask: Column | str) -> Column:
        """Concatenate and unescape the text spans that the loss mask marks as trained."""

        @arrow_udf("STRING")
        def apply_mask_udf(texts: pa.Array, masks: pa.Array) -> pa.Array:
            return pa.array(
                map(_extract_trained_text, texts.to_pylist(), masks.to_pylist()),
                pa.string(),
            )

        return self.unescape(apply_mask_udf(formatted, loss_mask))


def format_turns(df: DataFrame, template: ChatTemplate) -> DataFrame:
    """Render each row's ``turns``, adding the ``formatted`` text and its ``loss_mask``.

    The mask is run-length encoded: its ``chars`` sum to the text length in code points, and
    ``trained`` is true for the trained role's text, excluding the surrounding markers.

    Null roles and texts become empty strings, and texts are not truncated. Empty ``turns`` yield
    an empty string, and null ``turns`` yield null. Rows are independent, so duplicates and empty
    inputs need no special handling. Existing columns with the output names are overwritten; all
    others are preserved.
    """

    def build_segments(turn: Column) -> Column:
        role = template.escape(turn["role"])
        header = concat(lit(template.turn_start), role, lit(template.text_start))
        is_trained = turn["role"].eqNullSafe(template.trained_role)
        return array(
            record(text=header, trained=lit(False)),
            record(text=template.escape(turn["text"]), trained=is_trained),
            record(text=lit(template.turn_end), trained=lit(False)),
        )

    def build_output(segments: Column) -> Column:
        runs = transform(
            segments, lambda s: record(chars=length(s["text"]), trained=s["trained"])
        )
        return record(formatted=array_join(segments["text"], ""), loss_mask=runs)

    return with_struct_fields(
        df, bind_once(flatten(transform("turns", build_segments)), build_output)
    )


def _extract_trained_text(text: str | None, runs: list[dict] | None) -> str | None:
    if text is None or runs is None:
        return None
    spans = pairwise(accumulate((run["chars"] for run in runs), initial=0))
    return "".join(
        text[start:stop]
        for (start, stop), run in zip(spans, runs, strict=True)
        if run["trained"]
    )
