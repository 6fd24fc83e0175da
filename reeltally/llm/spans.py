"""Find and replace text spans in linear time using only Spark SQL expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from reeltally.functions.binding import let

_SCAN_BLOCK = 128


def _scan(values: Column, initial: Column, combine) -> Column:
    def accumulate(acc: Column, value: Column) -> Column:
        return F.array_append(acc, combine(F.element_at(acc, -1), value))

    prefixes = F.aggregate(values, F.array(initial).cast("array<int>"), accumulate)
    return F.slice(prefixes, 1, F.size(values))


def exclusive_scan(values: Column, combine) -> Column:
    """Compute the exclusive prefix scan of an integer array with ``combine``, starting from 0.

    Appending to an array copies it, so the values are scanned in small blocks.
    """
    zero = F.lit(0)

    def split_into_blocks(items: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK))
        return F.transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda block: F.aggregate(block, zero, combine))
        prefixes = _scan(totals, zero, combine)
        return F.zip_with(
            blocks, prefixes, lambda block, prefix: _scan(block, prefix, combine)
        )

    return F.flatten(let(let(values, split_into_blocks), scan_blocks))


def find_regex_spans(text: Column, pattern: str, context_chars: int) -> Column:
    """Return the leftmost, non-overlapping matches of ``pattern``, or null if there are none.

    Each match has its ``value``, its ``start`` and ``end`` in code points, and up to
    ``context_chars`` characters ``before`` and ``after`` it, truncated at neighbouring matches.
    The pattern must not match the empty string.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(gap_offset: Column, i: Column) -> Column:
            start = gap_offset + F.length(gaps[i])
            return F.struct(
                matches[i].alias("value"),
                start.alias("start"),
                (start + F.length(matches[i])).alias("end"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            )

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            exclusive_scan(lengths, lambda acc, length: acc + length), build_span
        )

    def build_spans_or_null(matches: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(matches, gaps))
        return F.when(F.size(matches) > 0, spans)

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans_or_null)


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with an uppercase ``[KIND]`` tag. ``spans`` must be sorted by start.

    Overlapping spans are merged and tagged with the kind of the first.
    """

    def build_redacted_text(characters: Column, sorted_spans: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return F.array_join(
                F.slice(characters, start + 1, (end - start).cast("int")), ""
            )

        def build_segment(span: Column, prev_end: Column) -> Column:
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        ends = sorted_spans["end"].cast("array<int>")
        segments = F.zip_with(
            sorted_spans,
            exclusive_scan(ends, lambda a, b: F.greatest(a, b)),
            build_segment,
        )
        return F.concat(
            F.array_join(segments, ""),
            slice_text(F.array_max(ends), F.size(characters)),
        )

    def redact_if_needed(sorted_spans: Column) -> Column:
        redacted = let(
            F.split(text, ""),
            lambda characters: build_redacted_text(characters, sorted_spans),
        )
        return F.when(F.size(sorted_spans) > 0, redacted).otherwise(text)

    return let(spans, redact_if_needed)
