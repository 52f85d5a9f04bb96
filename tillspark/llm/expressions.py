"""Small building blocks for expressions over words and text spans, all native to Spark."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
#: Matches that are placed together; their spans are joined in lists of this length, so work grows with their number.
CHUNK = 256
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column, pattern: str = WORD) -> Column:
    """All matches of ``pattern`` in order; none for a null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def positions(count: Column) -> Column:
    """0, 1, ... ``count`` - 1; empty if ``count`` is not positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def covered(spans: Column) -> Column:
    """How many positions lie in any of the spans, given as (start, end) sorted by start."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
    return F.aggregate(
        spans, start,
        lambda done, s: F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            (done["total"] + F.greatest(F.lit(0), s["end"] - F.greatest(done["end"], s["start"]))).alias("total")),
        lambda done: done["total"])


def matches(text: Column, pattern: str, kind: str) -> Column:
    """Non-overlapping matches from left to right as (kind, start, end, value), counted in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    spans = "array<struct<kind:string,start:int,end:int,value:string>>"
    none = F.array().cast(spans)

    def add(done: Column, value: Column, gap: Column) -> Column:
        first = done["at"] + F.length(gap)
        last = first + F.length(value)
        span = F.struct(F.lit(kind).alias("kind"), first.alias("start"), last.alias("end"), value.alias("value"))
        return F.struct(last.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    def place_chunk(done: Column, pairs: Column, i: Column) -> Column:
        start = F.struct(done["at"].alias("at"), none.alias("spans"))
        placed = F.aggregate(F.slice(pairs, i * CHUNK + 1, CHUNK), start, lambda done, p: add(done, p["value"], p["gap"]))
        return let(placed, lambda new: F.struct(
            new["at"].alias("at"), F.concat(done["lists"], F.array(new["spans"])).alias("lists")))

    def place(pairs: Column) -> Column:
        start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{spans}>").alias("lists"))
        chunks = positions(F.ceil(F.size(pairs) / CHUNK).cast("int"))
        return F.aggregate(chunks, start, lambda done, i: place_chunk(done, pairs, i), lambda done: F.flatten(done["lists"]))

    def placed(values: Column) -> Column:
        pairs = F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap"))
        return F.when(F.size(values) == 0, none).otherwise(let(pairs, place))

    return let(found, placed)


def count_kind(spans: Column, kind: str) -> Column:
    """How many of the spans are of one kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def joined(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined in their order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def replaced(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets; overlapping spans become one."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def add(done: Column, s: Column) -> Column:
        label = F.when(s["start"] >= done["at"], F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise("")
        before = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["text"], before, label).alias("text"))

    return F.aggregate(ordered, start, add, lambda done: F.concat(
        done["text"], F.substring(text, done["at"] + 1, F.greatest(F.length(text) - done["at"], F.lit(0)))))
