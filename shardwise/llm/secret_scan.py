"""Detect and redact credentials using column expressions, without a shuffle.

Three regexes match known credential formats. Any other long token is treated as a secret if it
passes a set of randomness tests, with the false discovery rate controlled per document.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    decode,
    element_at,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from shardwise.llm.expressions import let, prefix_scan, with_text
from shardwise.llm.randomness import flag_random_tokens

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[REDACTED]"

# Patterns for assignments to credential-like names, cloud access keys and long hex strings.
_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_VALUE_LENGTH = 6
_ACCESS_KEY = "AKIA[A-Z0-9]{16,}"
_HEX = "(?<![0-9a-f])[0-9a-f]{24,}+"
# Candidate tokens for the randomness tests, including any base64 padding.
_CANDIDATE = "(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}+={0,2}"

_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def find_secrets(
    text: Column, false_discovery_rate: float = FALSE_DISCOVERY_RATE
) -> Column:
    """Scan the full text, of any length, and return secrets as an array of ``(kind, start, end)``.

    Offsets are zero-based code points, and the end is exclusive. Spans are sorted by start, then in
    ``KINDS`` order. Spans of different kinds may overlap, and assignment spans include the name. A
    random token contained in a pattern match is not reported again. Null or empty text yields an
    empty array. The result does not depend on any other column or row.
    """

    def has_long_value(match: Column) -> Column:
        return (
            length(regexp_extract(match["text"], _ASSIGNMENT, 2)) >= _MIN_VALUE_LENGTH
        )

    def filter_random_tokens(candidates: Column) -> Column:
        tokens = transform(candidates, lambda match: btrim(match["text"], lit("=")))
        flags = let(
            tokens,
            lambda token_array: flag_random_tokens(token_array, false_discovery_rate),
        )
        return let(
            flags, lambda is_random: F.filter(candidates, lambda _, i: is_random[i])
        )

    def scan(full_text: Column) -> Column:
        matches_by_kind = (
            F.filter(_find_matches(full_text, _ASSIGNMENT), has_long_value),
            _find_matches(full_text, _ACCESS_KEY),
            _find_matches(full_text, _HEX),
            let(_find_matches(full_text, _CANDIDATE), filter_random_tokens),
        )
        spans = (
            transform(matches, _as_span(kind))
            for kind, matches in enumerate(matches_by_kind)
        )
        return let(sort_array(concat(*spans)), _format_findings)

    return let(coalesce(text, lit("")), scan)


def redact(text: Column, spans: Column, placeholder: str = PLACEHOLDER) -> Column:
    """Replace each run of overlapping spans in ``text`` with a single ``placeholder``.

    ``spans`` must be sorted by start. Text without spans, including null, is returned unchanged.
    """

    def replace_spans(
        findings: Column, max_ends: Column, utf32_bytes: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading BOM, so prepend one to preserve any BOM in the text.
            chunk = substring(utf32_bytes, 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(_BYTE_ORDER_MARK), chunk), "UTF-32")

        def build_segment(span: Column, i: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, i - 1))
            is_run_start = (i == 0) | (span["start"] > prev_end)
            return when(
                is_run_start,
                concat(slice_text(prev_end, span["start"]), lit(placeholder)),
            )

        suffix = slice_text(element_at(max_ends, -1), length(text))
        return concat(array_join(transform(findings, build_segment), ""), suffix)

    def redact_if_needed(findings: Column) -> Column:
        # UTF-32 is fixed-width, so slicing does not need to scan from the start of the text.
        redacted = let(
            _running_max_end(findings),
            lambda max_ends: let(
                encode(text, "UTF-32"),
                lambda utf32_bytes: replace_spans(findings, max_ends, utf32_bytes),
            ),
        )
        return when(size(findings) > 0, redacted).otherwise(text)

    return let(spans, redact_if_needed)


def redact_documents(docs_df: DataFrame) -> DataFrame:
    """Replace the secrets in ``text`` with a placeholder, preserving all rows and columns."""
    return with_text(docs_df, redact(docs_df.text, find_secrets(docs_df.text)))


def _find_matches(text: Column, pattern: str) -> Column:
    """Return the ``text``, ``start`` and ``end`` of each leftmost, non-overlapping match."""

    def to_match_struct(match: Column, end: Column) -> Column:
        return struct(
            match.alias("text"), (end - length(match)).alias("start"), end.alias("end")
        )

    def add_offsets(matches: Column) -> Column:
        gaps = when(size(matches) > 0, F.slice(split(text, pattern), 1, size(matches)))
        end_deltas = zip_with(
            gaps.otherwise(matches),
            matches,
            lambda gap, match: length(gap) + length(match),
        )
        return zip_with(
            matches, prefix_scan(end_deltas, lambda a, b: a + b), to_match_struct
        )

    return let(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def _as_span(kind: int) -> Callable[[Column], Column]:
    return lambda match: struct(
        match["start"].alias("start"),
        lit(kind).alias("kind"),
        match["end"].alias("end"),
    )


def _running_max_end(spans: Column) -> Column:
    """Return the running maximum of the spans' end offsets."""
    return prefix_scan(spans["end"], greatest)


def _format_findings(spans: Column) -> Column:
    def drop_redundant_spans(max_ends: Column) -> Column:
        def should_report(span: Column, i: Column) -> Column:
            is_pattern = span["kind"] < len(PATTERN_KINDS)
            return is_pattern | (span["end"] > zeroifnull(get(max_ends, i - 1)))

        return F.filter(spans, should_report)

    def resolve_kind_name(span: Column) -> Column:
        kind = lit(list(KINDS))[span["kind"]]
        return struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    return transform(
        let(_running_max_end(spans), drop_redundant_spans), resolve_kind_name
    )
