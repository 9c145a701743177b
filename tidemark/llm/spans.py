"""Regular-expression matches with their positions, as column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_MARK, _OTHER = "\x01", "\x02"
_FOUND = "array<struct<start:int,end:int,value:string,before:string>>"
SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"
# Spark copies the state of an aggregate at every step, so long arrays are worked through in blocks of this size.
_BLOCK = 64


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _before(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each number of an array, all numbers before it joined to one; 0 for the first."""

    def running(some: Column) -> Column:
        return F.aggregate(some, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(join(F.element_at(done, -1), x))))

    def together(blocks: Column) -> Column:
        starts = running(F.transform(blocks, lambda block: F.element_at(block, -1)))
        each = F.zip_with(
            blocks, F.slice(starts, 1, F.size(blocks)), lambda block, start: F.transform(F.slice(block, 1, F.size(block) - 1), lambda x: join(start, x))
        )
        return F.flatten(each)

    places = F.sequence(F.lit(1), F.size(values), F.lit(_BLOCK))
    return let(F.transform(places, lambda place: running(F.slice(values, place, F.lit(_BLOCK)))), together)


def matches(text: Column, pattern: str, context: int = 32) -> Column:
    """Leftmost, non-overlapping matches of a Java pattern in the whole text.

    An array of ``start`` and ``end`` (code points from 0, end exclusive),
    ``value``, and ``before``, up to ``context`` characters between the last
    match and this one.  The pattern must not match the control characters
    U+0001 and U+0002.
    """
    marked = F.regexp_replace(F.translate(text, _MARK, _OTHER), pattern, f"{_MARK}$0{_MARK}")

    def found(pieces: Column) -> Column:
        """Every second piece is a match."""

        def placed(starts: Column) -> Column:
            def match(i: Column) -> Column:
                start, value = F.element_at(starts, i), F.element_at(pieces, i)
                before = F.substring(F.element_at(pieces, i - 1), -context, context)
                return F.struct(start.alias("start"), (start + F.length(value)).alias("end"), value.alias("value"), before.alias("before"))

            return F.transform(F.sequence(F.lit(2), F.size(pieces), F.lit(2)), match)

        starts = _before(F.transform(pieces, lambda piece: F.length(piece)), lambda a, b: a + b)
        return F.when(F.size(pieces) > 1, let(starts, placed)).otherwise(F.array().cast(_FOUND))

    return let(F.split(marked, _MARK, -1), found)


def spans(found: Column, kind: str, order: int) -> Column:
    """Matches as spans of one kind; ``order`` ranks kinds that start at the same place."""
    return F.transform(
        found, lambda m: F.struct(m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("kind"))
    )


def listed(found: Column) -> Column:
    """``kind:start:end`` of spans by start, then order, joined by commas."""
    shown = F.transform(F.array_sort(found), lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(shown, ",")


def overlaps(rows: DataFrame, candidates: str, found: str, orders: int) -> DataFrame:
    """One row per candidate: ``_row``, the candidate ``c``, and ``overlapped``, for each order whether it overlaps such a span.

    ``rows`` has a number ``_row`` and two arrays of spans; those in ``found`` have
    an order below ``orders`` and don't overlap others of their order.  Of these,
    the last to start before a candidate's end also ends last, so one pass over
    the spans of a text in order tells all overlaps, however many it has.
    """
    asked = rows.select("_row", F.explode(candidates).alias("c")).select("_row", "c", F.col("c.end").alias("_at"), F.lit(0).alias("_is_found"))
    spans = rows.select("_row", F.explode(found).alias("s")).select("_row", "s", F.col("s.start").alias("_at"), F.lit(1).alias("_is_found"))
    before = Window.partitionBy("_row").orderBy("_at", "_is_found").rowsBetween(Window.unboundedPreceding, 0)
    last = [F.max(F.when(F.col("s.order") == order, F.col("s.end"))).over(before) for order in range(orders)]
    met = asked.unionByName(spans, allowMissingColumns=True).select("_row", "c", "_is_found", F.array(*last).alias("_ends")).where("_is_found = 0")
    return met.select("_row", "c", F.transform("_ends", lambda end: F.coalesce(end > F.col("c.start"), F.lit(False))).alias("overlapped"))


def replaced(text: Column, found: Column) -> Column:
    """The text with each span replaced by its kind in brackets; of overlapping spans the first is named.

    The text is cut once for each block of spans, and only the short pieces are
    searched for single spans.
    """

    def done(spans: Column, after: Column) -> Column:
        """``after`` is where the spans before each one end."""

        def block(i: Column) -> Column:
            start = F.element_at(after, i)

            def named(piece: Column) -> Column:
                def one(n: Column) -> Column:
                    span, last = F.element_at(spans, n), F.element_at(after, n)
                    name = F.concat(F.substring(piece, last - start + 1, span["start"] - last), F.lit("["), F.upper(span["kind"]), F.lit("]"))
                    return F.when(span["start"] >= last, name).otherwise("")

                return F.array_join(F.transform(F.sequence(i, F.least(i + _BLOCK - 1, F.size(spans))), one), "")

            last = F.element_at(spans, F.least(i + _BLOCK - 1, F.size(spans)))
            return let(F.substring(text, start + 1, last["start"] - start), named)

        end = F.greatest(F.element_at(after, -1), F.element_at(spans, -1)["end"])
        blocks = F.transform(F.sequence(F.lit(1), F.size(spans), F.lit(_BLOCK)), block)
        return F.concat(F.array_join(blocks, ""), F.substring(text, end + 1, F.length(text)))

    def ordered(spans: Column) -> Column:
        return let(_before(F.transform(spans, lambda s: s["end"]), F.greatest), lambda after: done(spans, after))

    return F.when(F.size(found) > 0, let(F.array_sort(found), ordered)).otherwise(text)
