"""Pre-tokenize text using Unicode 16 character classes.

A regex engine's Unicode version determines which characters count as letters or digits, which in
turn affects token ids. tiktoken uses Unicode 16, while the ``regex`` package uses newer versions.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import regex

# Code points that became letters or numbers after Unicode 16.
_NEWER_UNICODE_LETTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DF1 16EA0-16EB8
    16EBB-16ED3 16FF2-16FF3 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
    191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF
    1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
    2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_UNICODE_NUMBERS = "11DE0-11DE9 1246F 12475-1247F 12550-12686 16FF4-16FF6"

# A noncharacter, which no version of Unicode will assign.
_UNASSIGNED = "\uffff"


def _character_class(ranges: str) -> str:
    spans = (
        "-".join(chr(int(bound, 16)) for bound in span.split("-"))
        for span in ranges.split()
    )
    return f"[{''.join(spans)}]"


_NEWER_UNICODE_PATTERN = regex.compile(
    _character_class(_NEWER_UNICODE_LETTERS + _NEWER_UNICODE_NUMBERS)
)


def split_texts(texts: pa.Array, pattern: str) -> Iterator[list[str]]:
    """Yield the matches of ``pattern`` in each UTF-8 text.

    Letters and numbers added after Unicode 16 are treated as unassigned.
    """
    splitter = regex.compile(pattern)
    has_newer_chars = pc.match_substring_regex(
        texts.cast(pa.large_string(), safe=False), _NEWER_UNICODE_PATTERN.pattern
    )
    for raw, needs_masking in zip(
        texts.to_pylist(), has_newer_chars.to_pylist(), strict=True
    ):
        text = raw.decode(errors="replace")
        if needs_masking:
            matches = splitter.finditer(_NEWER_UNICODE_PATTERN.sub(_UNASSIGNED, text))
            yield [text[match.start() : match.end()] for match in matches]
        else:
            yield splitter.findall(text, concurrent=False)
