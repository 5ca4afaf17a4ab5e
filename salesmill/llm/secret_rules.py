"""Secret detection rules, and SQL expressions that locate and redact secrets in text."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_join,
    array_prepend,
    coalesce,
    concat,
    decode,
    encode,
    floor,
    get,
    greatest,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from salesmill.llm.corpus import let

SPANS_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Rule:
    """A Java regex that flags matches whose ``group`` has at least ``min_length`` characters.

    Matches are leftmost and non-overlapping, and a match that is too short still consumes its
    input. The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        """Hash of the rule definition, so that changing the rule invalidates earlier results."""
        definition = f"{self.kind}\n{self.pattern}\n{self.group}\n{self.min_length}"
        return hashlib.sha256(definition.encode()).hexdigest()[:16]

    def spans(self, text: Column) -> Column:
        """Return each full match as zero-based ``[start, end)`` code point offsets."""

        def get_lengths(parts: Column) -> Column:
            return transform(parts, lambda part: F.length(part))

        def get_group_lengths(group: int) -> Column:
            return get_lengths(regexp_extract_all(text, lit(self.pattern), group))

        # SQL does not expose match offsets, so use a cumulative sum of gap and match lengths.
        def build_spans(lengths: Column) -> Column:
            gaps = F.slice(get_lengths(split(text, self.pattern)), 1, size(lengths))
            ends = _prefix_scan(
                zip_with(gaps, lengths, lambda a, b: a + b), lambda a, b: a + b
            )
            candidates = zip_with(
                ends, lengths, lambda end, length: _span(end - length, end)
            )
            valid_spans = zip_with(
                candidates,
                get_group_lengths(self.group) if self.group else lengths,
                lambda span, length: when(length >= self.min_length, span),
            )
            return when(size(lengths) > 0, array_compact(valid_spans))

        return coalesce(
            let(get_group_lengths(0), build_spans), array().cast(SPANS_TYPE)
        )


# Credential assignments, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)

# Other well-known formats: PEM private keys, JSON web tokens, and passwords in URLs. A PEM key may
# have headers (e.g. when encrypted) or appear in a string literal with escaped newlines.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
        r"(?:[A-Za-z0-9+/=\s\\:,.()]++|-(?!-)){0,64}+"
        r"-----END(?: [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]{3,}+@"),
)


def redact(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace spans with ``placeholder``. Spans must be sorted by start and may overlap."""
    starts = array_prepend(_prefix_scan(spans["end"], greatest), 0)
    ends = array_append(spans["start"], F.length(text))

    # UTF-32 is fixed-width, so a segment can be sliced without scanning the preceding text.
    # Prepending a BOM stops the decoder from stripping a segment's own leading U+FEFF.
    def extract_segments(utf32_bytes: Column) -> Column:
        def extract_segment(start: Column, end: Column) -> Column:
            segment = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            with_bom = concat(encode(lit("\ufeff"), "UTF-32"), segment)
            return when(start <= end, decode(with_bom, "UTF-32"))

        return zip_with(starts, ends, extract_segment)

    segments = let(encode(text, "UTF-32"), extract_segments)
    return when(size(spans) > 0, array_join(segments, placeholder)).otherwise(text)


def _span(start: Column, end: Column) -> Column:
    return struct(start.alias("start"), end.alias("end"))


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the cumulative sum or maximum of non-negative values in O(log n) passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc,
            lambda value, i: combine(value, coalesce(get(acc, i - stride), lit(0))),
        )

    exponents = sequence(lit(0), floor(log2(size(values) + 1)))
    return aggregate(exponents, values.cast("array<int>"), scan_step)
