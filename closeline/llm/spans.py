"""Find and replace text spans using only built-in Spark SQL functions, in near-linear time in the text length.

A span has a `start` and an exclusive `end`, both zero-based code point offsets.
"""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# Four bytes per code point, which allows random access to a substring without scanning the text.
_FIXED_WIDTH = "UTF-32"
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` only once however often `func` references it."""
    return F.transform(F.array(value), lambda bound: func(bound))[0]


def find_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches as spans with their `value`. Matches must not be empty."""

    def build_spans(values: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(values))
        ends = _prefix_scan(
            F.zip_with(
                gaps, values, lambda gap, value: F.length(gap) + F.length(value)
            ),
            add,
        )
        spans = F.zip_with(
            values,
            ends,
            lambda value, end: F.struct(
                (end - F.length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return bind_once(F.regexp_extract_all(text, F.lit(pattern), 0), build_spans)


def replace_spans(
    text: Column, spans: Column, make_replacement: Callable[[Column, Column], Column]
) -> Column:
    """Replace each span in `text`. `spans` must have `start` as their first field, and may overlap.

    `make_replacement` receives a span and the number of its code points not covered by earlier spans.
    Spans with no such code points are skipped.
    """

    def rebuild_text(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any in the text.
            encoded = F.substring(
                inputs["units"], 4 * start + 1, 4 * F.greatest(end - start, F.lit(0))
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), encoded), _FIXED_WIDTH)

        def concat_segments(max_ends: Column) -> Column:
            def render_segment(span: Column, index: Column) -> Column:
                previous_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
                n_replaced = span["end"] - F.greatest(span["start"], previous_end)
                return F.when(
                    n_replaced > 0,
                    F.concat(
                        slice_text(previous_end, span["start"]),
                        make_replacement(span, n_replaced),
                    ),
                )

            trailing_text = slice_text(F.element_at(max_ends, -1), F.length(text))
            return F.concat(
                F.array_join(F.transform(inputs["spans"], render_segment), ""),
                trailing_text,
            )

        return bind_once(
            _prefix_scan(inputs["spans"]["end"], F.greatest), concat_segments
        )

    prepared_inputs = F.struct(
        F.encode(text, _FIXED_WIDTH).alias("units"), F.sort_array(spans).alias("spans")
    )
    return F.when(
        F.size(spans) > 0, bind_once(prepared_inputs, rebuild_text)
    ).otherwise(text)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute the inclusive prefix scan of `numbers`. 0 must be the identity of `combine`.

    The stride doubles in every pass. Appending to an array instead would copy it once per element.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(values: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(values))) - 1), values, scan_step
        )

    return bind_once(numbers, scan)
