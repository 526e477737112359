"""Delete passages that repeat across documents, found by winnowing.

Every text is a sequence of word hashes. From each window of consecutive ``shingle``-word hashes the least is
selected as a fingerprint, so any passage of ``least_words`` words has a fingerprint wherever it
stands, at line ends or within a line. Fingerprints are joined on their hash to the first place that has
them, neighbouring matches are merged, matches are extended word by word both ways, and every run but the
first is deleted. A passage whose fingerprints stood first in different documents may escape that. It then
goes beyond a match, as all its copies do at the same word. So where several matches end alike, the passages
across that end are compared whole. Word hashes rather than whole-line hashes are selected because repeated
passages often begin and end within a line.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from lakeloom.llm.decontamination import hash_filter, passes
from lakeloom.llm.storage import stored
from lakeloom.llm.words import WORD_BYTES, hash_words, row_slices, shingle_hashes, text_bytes


def _slide(values: np.ndarray, window: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each ``window`` consecutive values."""
    span = 1
    while span < window:
        step = min(span, window - span)
        values, span = pick(values[:-step], values[step:]), span + step
    return values


def select_minima(marks: np.ndarray, valid: np.ndarray, window: int) -> np.ndarray:
    """Positions that hold the least mark of any ``window`` consecutive valid positions."""
    if len(marks) < window:
        return np.zeros(0, np.int64)
    # Valid positions of one text are consecutive and those of two texts never touch.
    gaps = np.append(0, np.cumsum(~valid))
    least = np.where(gaps[window:] == gaps[:-window], _slide(marks, window, np.minimum), 0)
    # No window's least exceeds a mark within it, so the greatest of them equals the mark if any does.
    beside = np.zeros(window - 1, np.uint64)
    chosen = valid & (_slide(np.concatenate([beside, least, beside]), window, np.maximum) == marks)
    at = np.flatnonzero(chosen)
    # Where one word repeats, all marks are equal: one in each window is enough, and the last.
    opens = np.append(True, (np.diff(at) > 1) | (marks[at[1:]] != marks[at[:-1]]))[:len(at)]
    place = np.arange(len(at)) - np.maximum.accumulate(np.where(opens, np.arange(len(at)), 0))
    return at[(place % window == 0) | np.append(opens[1:], True)[:len(at)]]


def fingerprints(docs: DataFrame, shingle: int, window: int) -> DataFrame:
    """``mark`` and place (``row``, ``id``, ``at``) of every fingerprint of (row, id, text)."""
    kind = docs.schema["id"].dataType.simpleString()

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                words, counts = hash_words(rows.column("text"))
                marks, valid = shingle_hashes(words, counts, shingle)
                at = select_minima(marks, valid, window)
                ends = np.cumsum(counts)
                owner, found = np.searchsorted(ends, at, side="right"), pa.array(marks[at].view(np.int64))
                owner, at = pa.array(owner), pa.array((at - (ends - counts)[owner]).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [found, rows.column("row").take(owner), rows.column("id").take(owner), at],
                    ["mark", "row", "id", "at"])

    return docs.mapInArrow(select, f"mark long, row long, id {kind}, at int")


def may_hold(rows: DataFrame, *key: str) -> Column:
    """Whether a row's ``key`` may be among those of ``rows``: true for all of them and for few others.

    It keeps all other rows out of a join's shuffle. Only the key's hash goes to Python.
    """
    bits = hash_filter(rows.select(F.xxhash64(*key).alias("mark")))

    @F.pandas_udf("boolean")
    def test(marks: pd.Series) -> pd.Series:
        return pd.Series(passes(marks.to_numpy(np.int64).view(np.uint64), bits))

    return test(F.xxhash64(*key))


def surroundings(docs: DataFrame, places: DataFrame, reach: int) -> DataFrame:
    """For each ``passage`` of a document in ``places`` (row, passage, begin, end) the words around it.

    ``sides`` has the word hashes outwards to the ``left`` and to the ``right`` and, in order, the ``places``
    where the passage begins between them. So a passage that a document repeats is one row, and a phrase
    repeated over and over has its surroundings once. Half of each hash will do, as words are compared one
    by one.
    """
    passage = places.schema["passage"].dataType.simpleString()
    wanted = stored(places.groupBy("row").agg(F.collect_set(F.struct("passage", "begin", "end")).alias("places")),
                    "wanted-places")
    side = pa.struct([("places", pa.list_(pa.int32())), ("left", pa.list_(pa.int32())), ("right", pa.list_(pa.int32()))])

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                words, counts = hash_words(rows.column("text"))
                words, first = words.astype(np.uint32).view(np.int32), np.cumsum(counts) - counts
                numbers, passages, sides = [], [], []
                for number, at, n, spans in zip(rows.column("row").to_pylist(), first, counts,
                                             rows.column("places").to_pylist()):
                    own, found = words[at:at + n], {}
                    for span in sorted(spans, key=lambda s: s["begin"]):
                        begin, end = span["begin"], span["end"]
                        left = own[max(0, begin - reach):begin][::-1]
                        alike = len(left), own[begin - len(left):end + reach].tobytes()
                        around = found.setdefault(tuple(span["passage"].values()), (span["passage"], {}))[1]
                        around.setdefault(alike, {"places": [], "left": left, "right": own[end:end + reach]})["places"].append(begin)
                    for shared, around in found.values():
                        numbers.append(number)
                        passages.append(shared)
                        sides.append(list(around.values()))
                yield pa.RecordBatch.from_arrays([
                    pa.array(numbers, pa.int64()),
                    pa.array(passages, rows.schema.field("places").type.value_type.field("passage").type),
                    pa.array(sides, pa.list_(side))], ["row", "passage", "sides"])

    return docs.filter(may_hold(wanted, "row")).join(wanted, "row").mapInArrow(
        look, f"row long, passage {passage}, "
              "sides array<struct<places:array<int>,left:array<int>,right:array<int>>>")


def _common(sides: pa.ListArray, there: pa.ListArray, owner: np.ndarray) -> tuple[np.ndarray, pa.Array]:
    """How many words each list of ``sides`` begins with that ``there[owner]`` begins with too, and its next word."""
    words, others = np.append(sides.values.to_numpy(), np.int32(0)), there.values.to_numpy()
    begin, size = sides.offsets.to_numpy()[:-1], np.diff(sides.offsets.to_numpy())
    length = np.minimum(size, np.diff(there.offsets.to_numpy())[owner])
    place = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
    unequal = np.flatnonzero(words[np.repeat(begin, length) + place] !=
                             others[np.repeat(there.offsets.to_numpy()[:-1][owner], length) + place])
    ended, first = np.unique(np.repeat(np.arange(len(length)), length)[unequal], return_index=True)
    length[ended] = place[unequal[first]]
    ends = length == size
    return length, pa.array(words[np.where(ends, len(words) - 1, begin + length)], mask=ends)


def series(side: np.ndarray, begin: np.ndarray, end: np.ndarray, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """The first and the last match of each match's series: long enough, of one ``side``, each touching the next."""
    joins = (side[1:] == side[:-1]) & (begin[1:] <= end[:-1]) & (end[1:] - begin[1:] >= least_words)
    opens = np.append(True, ~joins)[:len(side)]
    first, number = np.flatnonzero(opens), np.cumsum(opens) - 1
    return first[number], np.append(first[1:], len(side))[number] - 1


def extended_matches(pairs: DataFrame, least_words: int, shingle: int) -> DataFrame:
    """The places of (row, passage, sides, there) with the words around them that the first place has too.

    ``at`` and ``until`` bound the match found by fingerprints, ``begin`` and ``end`` the extended one;
    ``before`` and ``after`` are the words next to it, null at the text's ends. ``origin``, ``source`` and
    ``first`` tell where the match stands first. The first place itself is left out.

    Where a text repeats a phrase over and over, alike matches follow each other without a gap. ``upto`` is
    the end of such a series, or of a single match. Matches in its midst are left out: the series covers
    every passage around them, and its first and last match have the same passages around.
    """
    kind, reach = pairs.schema["passage"].dataType["source"].dataType.simpleString(), least_words - shingle

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, sides, there, passage = (batch.column(c) for c in ("row", "sides", "there", "passage"))
            owner, side = np.repeat(np.arange(len(sides)), np.diff(sides.offsets.to_numpy())), sides.flatten()
            left, before = _common(side.field("left"), there.field("left"), owner)
            right, after = _common(side.field("right"), there.field("right"), owner)
            places = side.field("places")
            at, near = places.flatten().to_numpy(), np.repeat(np.arange(len(side)), np.diff(places.offsets.to_numpy()))
            origin, first, last = (passage.field(c).to_numpy() for c in ("origin", "begin", "end"))
            later = (row.to_numpy() != origin)[owner[near]] | (at != first[owner[near]])
            at, near = at[later], near[later]
            until = at + (last - first)[owner[near]]
            begin, end = at - left[near], until + right[near]
            head, tail = series(near, begin, end, least_words)
            number = np.arange(len(at))
            kept = np.flatnonzero((number == head) | (number == tail) |
                                  (at - reach < begin[head]) | (until + reach > end[tail]))
            rows, near = pa.array(owner[near[kept]]), pa.array(near[kept])
            yield pa.RecordBatch.from_arrays(
                [row.take(rows), *(passage.field(c).take(rows) for c in ("origin", "source", "begin")),
                 *(pa.array(values[kept].astype(np.int32)) for values in (at, until, begin, end, end[tail])),
                 before.take(near), after.take(near)],
                ["row", "origin", "source", "first", "at", "until", "begin", "end", "upto", "before", "after"])

    return pairs.mapInArrow(extend, f"row long, origin long, source {kind}, first int, at int, until int, "
                                    "begin int, end int, upto int, before int, after int")


def open_passages(matches: DataFrame, least_words: int, shingle: int) -> DataFrame:
    """Where passages begin that a match holds in part and another place may hold whole: ``row``, ``low`` to ``high``.

    Copies of such a passage leave the first place of their common fingerprint at the same word and go on
    with the same word. Ends of matches that no other match shares are left out, but for a few, which do no harm.
    """
    shift = F.col("at") - F.col("first")
    left = matches.select(
        "row", "origin", "first", F.lit(True).alias("left"), (F.col("begin") - shift).alias("edge"), F.col("before").alias("word"),
        F.greatest(F.col("at") + shingle - least_words, F.lit(0)).alias("low"), (F.col("begin") - 1).alias("high"))
    right = matches.select(
        "row", "origin", "first", F.lit(False).alias("left"), (F.col("end") - shift).alias("edge"), F.col("after").alias("word"),
        F.greatest(F.col("end") - least_words + 1, F.lit(0)).alias("low"), (F.col("until") - shingle).alias("high"))
    ends = stored(left.unionByName(right).filter("word is not null and low <= high"), "match-ends")
    alike = ["origin", "left", "edge", "word"]
    found = ends.filter(may_hold(ends.groupBy(alike).agg(F.count("*").alias("n")).filter("n > 1"), *alike))
    # Where one word repeats, a copy's fingerprints may all match the first place at another word.
    first = found.select(F.col("origin").alias("row"), F.col("first").alias("low"), F.col("first").alias("high"))
    return found.select("row", "low", "high").unionByName(first)


def whole_passages(docs: DataFrame, places: DataFrame, least_words: int) -> DataFrame:
    """``passage`` (a hash of all its words) and place of every passage of ``least_words`` words that begins in ``places``."""
    wanted = stored(places.groupBy("row").agg(F.collect_set(F.struct("low", "high")).alias("places")), "open-places")
    kind = docs.schema["id"].dataType.simpleString()

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in row_slices(batch, "text"):
                words, counts = hash_words(rows.column("text"))
                value, valid = shingle_hashes(words, counts, least_words)
                places, first = rows.column("places"), np.cumsum(counts) - counts
                low, high = (places.flatten().field(c).to_numpy() for c in ("low", "high"))
                low, size = low + np.repeat(first, np.diff(places.offsets.to_numpy())), high - low + 1
                near = np.unique(np.repeat(low - np.cumsum(size) + size, size) + np.arange(size.sum()))
                near = near[valid[near]]
                owner = np.searchsorted(np.cumsum(counts), near, side="right")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(value[near].view(np.int64)), rows.column("row").take(pa.array(owner)),
                     rows.column("id").take(pa.array(owner)), pa.array((near - first[owner]).astype(np.int32))],
                    ["passage", "row", "id", "begin"])

    return docs.filter(may_hold(wanted, "row")).join(wanted, "row").mapInArrow(
        look, f"passage long, row long, id {kind}, begin int")


def escaped_passages(docs: DataFrame, matches: DataFrame, least_words: int, shingle: int) -> DataFrame:
    """Later occurrences that go beyond ``matches``: ``row``, ``source``, ``begin``, ``end``."""
    passages = stored(whole_passages(docs, open_passages(matches, least_words, shingle), least_words), "whole-passages")
    place = F.struct(F.col("id").isNull().alias("nameless"), "id", "row", "begin")
    first = stored(passages.groupBy("passage").agg(F.min(place).alias("first"), F.count("*").alias("n")).filter("n > 1"),
                   "first-passages")
    # A passage that overlaps its own first occurrence is part of it.
    repeated = passages.filter(may_hold(first, "passage")).join(first, "passage").filter(
        (F.col("row") != F.col("first.row")) | (F.col("begin") >= F.col("first.begin") + least_words)).select(
        "row", F.col("first.id").alias("source"), "begin")
    # Passages that overlap or touch are one span.
    along = Window.partitionBy("row", "source").orderBy("begin")
    opens = F.coalesce(F.col("begin") - F.lag("begin").over(along) > least_words, F.lit(True)).cast("int")
    return repeated.withColumn("opens", opens).withColumn("span", F.sum("opens").over(along)).groupBy("row", "source", "span").agg(
        F.min("begin").alias("begin"), (F.max("begin") + least_words).cast("int").alias("end")).drop("span")


def repeated_passages(docs: DataFrame, least_words: int = 50, shingle: int = 25) -> DataFrame:
    """Later occurrences of repeated passages of (row, id, text): ``row``, ``source``, ``begin``, ``end``.

    ``begin`` and ``end`` count words; ``source`` is the id of the document with the first
    occurrence. Documents come in order of their ids, those without one last.
    """
    window = least_words - shingle + 1
    prints = stored(fingerprints(docs, shingle, window), "fingerprints")
    place = F.struct(F.col("id").isNull().alias("nameless"), "id", "row", "at")
    firsts = stored(prints.groupBy("mark").agg(F.min(place).alias("first"), F.count("*").alias("n"))
                    .filter("n > 1").select("mark", "first"), "first-places")
    later = prints.join(firsts, "mark").filter(
        (F.col("row") != F.col("first.row")) | (F.col("at") != F.col("first.at"))).select(
        "row", "at", F.col("first.row").alias("origin"), F.col("first.id").alias("source"), (F.col("at") - F.col("first.at")).alias("shift"))
    # Within one repeated passage both places have the same fingerprints, at most a window apart.
    along = Window.partitionBy("row", "origin", "shift").orderBy("at")
    runs = later.withColumn("opens", F.coalesce(F.col("at") - F.lag("at").over(along) > window, F.lit(True)).cast("int"))
    runs = runs.withColumn("run", F.sum("opens").over(along)).groupBy("row", "origin", "source", "shift", "run").agg(
        F.min("at").alias("begin"), (F.max("at") + shingle).alias("end"))
    passage = F.struct("origin", "source", (F.col("begin") - F.col("shift")).alias("begin"), (F.col("end") - F.col("shift")).alias("end"))
    runs = stored(runs.select("row", passage.alias("passage"), "begin", "end"), "matched-runs")
    first = runs.select(F.col("passage.origin").alias("row"), "passage", "passage.begin", "passage.end").distinct()
    near = stored(surroundings(docs, runs.unionByName(first), least_words), "surroundings")

    there = near.filter("row = passage.origin").select("passage", F.filter(
        "sides", lambda side: F.array_contains(side["places"], F.col("passage.begin")))[0].alias("there"))
    later = near.filter("row <> passage.origin or size(sides) > 1 or size(sides[0].places) > 1")
    matches = stored(extended_matches(later.join(there, "passage").select("row", "passage", "sides", "there"),
                                      least_words, shingle), "extended-matches")
    found = matches.filter(F.col("end") - F.col("begin") >= least_words).select("row", "source", "begin", F.col("upto").alias("end"))
    return found.unionByName(escaped_passages(docs, matches, least_words, shingle))


def cut_words(text: str, spans: list[dict]) -> tuple[str, int]:
    """``text`` without the words of the spans and what stands between them, and how many words went."""
    data, _ = text_bytes(pa.array([text]))
    inside = WORD_BYTES[data] != 0
    starts = np.append(np.flatnonzero(inside & ~np.append(False, inside[:-1])), len(data))
    kept, done, removed = [], 0, 0
    for span in sorted(spans, key=lambda s: (s["begin"], s["end"])):
        begin, end = max(done, span["begin"]), max(done, span["end"])
        kept.append(data[starts[done] if done else 0:starts[begin]].tobytes())
        done, removed = end, removed + end - begin
    return b"".join([*kept, data[starts[done] if done else 0:].tobytes()]).decode(), removed


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           least_words: int = 50) -> DataFrame:
    """For each row: ``id``, ``text`` without repeated passages, ``removed`` words and ``sources``.

    A passage is ``least_words`` or more consecutive words, compared in lower case without punctuation. It
    stays where it stands first: in the document with the least id, at its first place; documents without
    an id come last. ``sources`` lists the documents that keep what was removed. Null texts stay null; texts
    shorter than a passage are unchanged; rows that repeat an id count as documents of their own; an empty
    table stays empty.
    """
    # The numbers are stored once, so that every later pass over the texts sees the same ones.
    rows = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
                              F.col(text_col).alias("text")), "numbered-texts")
    spans = stored(repeated_passages(rows, least_words).groupBy("row").agg(
        F.collect_set(F.struct("begin", "end")).alias("spans"), F.collect_set("source").alias("sources")), "repeats")
    kind = rows.schema["id"].dataType.simpleString()
    schema = f"id {kind}, text string, removed long, sources array<{kind}>"

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                cuts = [cut_words(text, spans) if spans else (text, 0) for text, spans in zip(
                    part.column("text").to_pylist(), part.column("spans").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array([text for text, _ in cuts], pa.string()),
                     pa.array([removed for _, removed in cuts], pa.int64()), part.column("sources")],
                    ["id", "text", "removed", "sources"])

    none = F.array().cast(f"array<{kind}>")
    marked = rows.withColumn("marked", may_hold(spans, "row"))
    repeated = marked.filter("marked").drop("marked").join(spans, "row", "left").select(
        "id", "text", "spans", F.coalesce("sources", none).alias("sources")).mapInArrow(cut, schema)
    return marked.filter("not marked").select(
        "id", "text", F.lit(0).cast("long").alias("removed"), none.alias("sources")).unionByName(repeated)
