"""Passages of 50 words or more that another document holds as well, or nearly.

1. Of every few shingles in a row the one with the least hash is an anchor. Texts that
   hold the same few shingles in a row have the same anchor there.
2. Anchors of several documents are linked to the first of them. Each run of 50 words
   whose anchors all have links is looked up as a whole, so every exact copy is found,
   however frequent its single lines are in other documents.
3. A document is compared with the first holder of its anchors, shingle by shingle, where
   they share enough anchors for a near copy. Stretches that are an exact copy from it have
   nothing left to find.
4. Frequent lines may hide a passage's other holder behind a first one that has the line
   only. So where enough anchors are still not covered for a passage, all shingles there are
   looked up in the earlier documents that may hold it. A few holders of each shingle are
   compared at once. Where a passage is still possible, the document is compared with all
   earlier holders of the rarest shingles: as many as every holder of it must have one of.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timeclerk.llm.shingles import SHINGLE_WORDS, shingle_batches
from timeclerk.llm.tables import discard, read, saved
from timeclerk.llm.words import WORD_PATTERN, split_words, text_key, text_or_empty

MIN_WORDS = 50
#: Shingles of a passage that the other document must hold, as a share.
SIMILARITY = 0.8
LENGTH = MIN_WORDS - SHINGLE_WORDS + 1
#: Shingles in a row of which one is an anchor.
ANCHORED = 5
#: Shingles that a changed, added, removed or moved word makes unknown, at the least.
CHANGE = SHINGLE_WORDS - 1
#: Anchors that a near copy shares at the least: those of ``LENGTH`` shingles with two changes.
FEWEST_ANCHORS = 5
#: Words before and after the shared anchors that may belong to a passage too.
MARGIN = 25
#: Rows of a batch that a task works on at once, and rows or characters that it collects
#: before it passes them on. A stretch may be linked to many documents, so without these
#: bounds a task's memory would grow with what documents share.
ROWS_AT_ONCE, MOST_ROWS, MOST_CHARACTERS = 500, 50_000, 1 << 22

#: Earlier holders of a shingle that a stretch is compared with before any others are looked up.
AT_HAND = 16
#: Stands for no holder: no document comes before it.
LAST = (1 << 63) - 1

_random = np.random.default_rng(77)
FACTORS = _random.integers(1, 1 << 62, 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def sliding(values: np.ndarray, width: int, choose: Callable) -> np.ndarray:
    """``choose`` over every run of ``width`` values, by doubling."""
    reach = 1
    while 2 * reach <= width:
        values, reach = choose(values[:-reach], values[reach:]), 2 * reach
    rest = width - reach
    return choose(values[: len(values) - rest], values[rest:]) if rest else values


def least_places(values: np.ndarray, length: int) -> np.ndarray:
    """Places of the values that are the least of some run of ``length``."""
    border = np.zeros(length - 1, np.uint64)
    least = np.concatenate([border, sliding(values, length, np.minimum), border])
    return np.flatnonzero(sliding(least, length, np.maximum) == values)


def compact_windows(values: np.ndarray, length: int) -> list[tuple[int, int, int]]:
    """(left, place, right) of all windows of ``length`` or more; a 0 is a border.

    Only a value that is the least of some run of that length has such a window, and all
    values below it nearby are of this kind too. So the tree is built over those alone.
    """
    if len(values) < length:
        return []
    chosen = least_places(values, length)
    windows, open_ = [], []
    for place, value in zip(chosen.tolist() + [len(values)], values[chosen].tolist() + [-1]):
        while open_ and open_[-1][1] > value:
            at, least_value = open_.pop()
            left = open_[-1][0] + 1 if open_ else 0
            if least_value and place - left >= length:
                windows.append((left, at, place - 1))
        open_.append((place, value))
    return windows


def _anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        first = 0
        for shingles, counts in shingle_batches(batch["text"]):
            docs = batch["doc"].to_numpy()[first : first + len(counts)]
            first += len(counts)
            # A 0 between the texts keeps runs within one of them.
            owner = np.repeat(np.arange(len(counts)), counts)
            places = np.arange(len(shingles)) + owner + 1
            begins = np.cumsum(counts) - counts + np.arange(len(counts)) + 1
            values = np.zeros(len(shingles) + len(counts) + ANCHORED, np.uint64)
            values[places] = np.maximum(shingles * FACTORS[0], np.uint64(1))
            chosen = least_places(values, ANCHORED)
            chosen = chosen[values[chosen] > 0]
            own = np.searchsorted(begins, chosen, side="right") - 1
            anchors = values[chosen]
            # Phrases that a text repeats count once for it.
            once = np.zeros(len(chosen), bool)
            once[np.unique(anchors + own.astype(np.uint64) * FACTORS[1], return_index=True)[1]] = True
            yield pd.DataFrame(
                {"anchor": anchors.view(np.int64), "doc": docs[own], "place": chosen - begins[own], "once": once}
            )


def chains(places: np.ndarray) -> list[tuple[int, int]]:
    """First and last of the places that follow each other as anchors of copied words do."""
    gaps = np.flatnonzero(np.diff(places) > ANCHORED)
    return list(zip(places[np.append(0, gaps + 1)].tolist(), places[np.append(gaps, len(places) - 1)].tolist()))


def possible_passages(places: np.ndarray) -> list[tuple[int, int]]:
    """First and last anchor of each stretch that may hold a near copy, from the places of
    the anchors shared. Counts the fewest unknown shingles that can lie between and around."""
    if len(places) < FEWEST_ANCHORS:
        return []
    around, joined = 2 * ANCHORED - 1, []
    for first, last in chains(places):
        unknown = 0
        while joined:
            before = joined[-1]
            between = max(CHANGE, (first - before[1] - ANCHORED) // 2)
            if before[2] + between + unknown > (1 - SIMILARITY) * (last - before[0] + around):
                break
            first, unknown = before[0], before[2] + between + unknown
            joined.pop()
        joined.append((first, last, unknown))
    found = []
    for first, last, unknown in joined:
        length = last - first + around
        # Words beyond a change near an end are too few for an anchor.
        changes = max(0, -((length - LENGTH) // (2 * CHANGE)))
        if unknown + CHANGE * changes <= (1 - SIMILARITY) * (length + 2 * CHANGE * changes):
            found.append((first, last))
    return found


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, ``ROWS_AT_ONCE`` at a time."""
    for batch in batches:
        for begin in range(0, batch.num_rows, ROWS_AT_ONCE):
            yield batch.slice(begin, ROWS_AT_ONCE)


OPEN = pa.schema([("doc", pa.int64()), ("low", pa.int32()), ("high", pa.int32()), ("anchor", pa.int64())])


def _candidate_batch(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    types = [pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc", "first", "low", "high"])


def _held(batch: pa.RecordBatch) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Row, document, and its anchors in order: place, hash, first holder, frequency."""
    anchors = batch.column("anchors")
    ends = np.cumsum(anchors.value_lengths().to_numpy(zero_copy_only=False)).tolist()
    columns = [column.to_numpy() for column in anchors.flatten().flatten()]
    for row, (doc, begin, end) in enumerate(zip(batch.column("doc").to_pylist(), [0, *ends], ends)):
        order = np.argsort(columns[0][begin:end])
        yield row, doc, *(column[begin:end][order] for column in columns)


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for _, doc, places, _, firsts, _ in _held(batch):
            # Linked to its own document, a stretch is looked up for exact copies.
            rows += [(doc, doc, a, b) for a, b in chains(places) if b - a + 2 * ANCHORED - 1 >= LENGTH]
            order = np.argsort(firsts, kind="stable")
            others, begins, counts = np.unique(firsts[order], return_index=True, return_counts=True)
            for at in np.flatnonzero((counts >= FEWEST_ANCHORS) & (others != doc)).tolist():
                shared = places[order[begins[at] : begins[at] + counts[at]]]
                rows += [(doc, int(others[at]), a, b) for a, b in possible_passages(shared)]
            if len(rows) >= MOST_ROWS:
                yield _candidate_batch(rows)
                rows = []
        if rows:
            yield _candidate_batch(rows)


def rarest(
    places: np.ndarray, hashes: np.ndarray, frequency: np.ndarray, possible: Callable = possible_passages
) -> np.ndarray:
    """The hashes to look up: few and rare ones without which no passage is ``possible``."""
    steps = np.unique(frequency)
    low, high = 0, len(steps) - 1
    while low < high:
        middle = (low + high) // 2
        if possible(places[frequency > steps[middle]]):
            low = middle + 1
        else:
            high = middle
    chosen = frequency <= steps[low]
    for at in np.flatnonzero(chosen)[np.argsort(-frequency[chosen], kind="stable")]:
        fewer = chosen & (hashes != hashes[at])
        if chosen[at] and not possible(places[~fewer]):
            chosen = fewer
    return np.unique(hashes[chosen])


def _left_open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches outside the passages found that may hold others, once for each anchor to look up."""
    for batch in slices(batches):
        found, parts = batch.column("found"), []
        for row, doc, places, anchors, firsts, frequency in _held(batch):
            left = firsts != doc
            if found[row].is_valid:
                begins, ends = (column.to_numpy() for column in found[row].values.flatten())
                _, begins, ends = merged(np.zeros(len(begins), np.int64), begins, ends)
                at = np.searchsorted(begins, places, side="right") - 1
                left &= (at < 0) | (places + SHINGLE_WORDS > ends[at])
            places, anchors, frequency = places[left], anchors[left], frequency[left]
            for low, high in possible_passages(places):
                within = slice(*np.searchsorted(places, [low, high + 1]))
                chosen = rarest(places[within], anchors[within], frequency[within])
                parts.append(pd.DataFrame({"doc": doc, "low": low, "high": high, "anchor": chosen}))
        if parts:
            yield pa.RecordBatch.from_pandas(pd.concat(parts), OPEN, preserve_index=False)


def uncovered(stretches: list[dict], copies: list[dict] | None) -> list[dict]:
    """The stretches with a word that lies in no exact copy from the same document."""
    ranges: dict[int, list[tuple[int, int]]] = {}
    for copy in copies if copies is not None else []:
        ranges.setdefault(copy["first"], []).append((copy["begin"], copy["end"]))
    return [
        s
        for s in stretches
        if not any(a <= s["low"] and s["high"] + SHINGLE_WORDS <= b for a, b in ranges.get(s["first"], []))
    ]


def _passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The text of each stretch; the words of a document are found once for all of its own."""
    columns = ["doc", "first", "low", "passage"]
    for batch in batches:
        rows, characters = [], 0
        for doc, text, stretches, copies in zip(batch["doc"], batch["text"], batch["stretches"], batch["copies"]):
            left = uncovered(stretches, copies)
            words = split_words(text) if len(left) else []
            for stretch in left:
                low = max(0, stretch["low"] - MARGIN)
                passage = b" ".join(words[low : stretch["high"] + SHINGLE_WORDS + MARGIN])
                rows.append((doc, stretch["first"], low, passage.decode("utf-8", "surrogatepass")))
                characters += len(passage)
                if characters >= MOST_CHARACTERS:
                    yield pd.DataFrame(rows, columns=columns)
                    rows, characters = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=columns)


def run_hashes(shingles: np.ndarray) -> np.ndarray:
    """A hash of each run of ``MIN_WORDS`` words, from the shingles of a text."""

    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mixed = left * FACTORS[0] + right
        return (mixed ^ (mixed >> np.uint64(32))) * FACTORS[1]

    return sliding(shingles, LENGTH, joined) if len(shingles) >= LENGTH else shingles[:0]


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The runs of the stretches' texts, found in the Python worker that cuts them out."""
    for batch in _passages(batches):
        docs, lows, first = batch["doc"].to_numpy(), batch["low"].to_numpy(), 0
        for shingles, counts in shingle_batches(batch["passage"]):
            runs = [run_hashes(own) for own in np.split(shingles, np.cumsum(counts)[:-1])]
            lengths = [len(own) for own in runs]
            begins = [low + np.arange(length) for low, length in zip(lows[first:], lengths)]
            owners = np.repeat(docs[first : first + len(runs)], lengths)
            yield pd.DataFrame({"run": np.concatenate(runs).view(np.int64), "doc": owners, "begin": np.concatenate(begins)})
            first += len(runs)


def shared_runs(known: np.ndarray) -> list[tuple[int, int]]:
    """Word ranges of at least ``MIN_WORDS`` in which enough shingles are ``known``.

    Neighbouring runs of known shingles are joined while the whole keeps its share.
    """
    edges = np.flatnonzero(np.diff(np.concatenate([[0], known.astype(np.int8), [0]])))
    joined: list[list[int]] = []
    for begin, end in edges.reshape(-1, 2).tolist():
        run = [begin, end, end - begin]
        while joined and joined[-1][2] + run[2] >= SIMILARITY * (run[1] - joined[-1][0]):
            before = joined.pop()
            run = [before[0], run[1], before[2] + run[2]]
        joined.append(run)
    return [(begin, end + SHINGLE_WORDS - 1) for begin, end, _ in joined if end - begin >= LENGTH]


def _shingles_of(texts: pd.Series) -> list[np.ndarray]:
    """The shingles of each text in order."""
    return [part for shingles, counts in shingle_batches(texts) for part in np.split(shingles, np.cumsum(counts)[:-1])]


def _stretch_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in _passages(batches):
        for doc, low, own in zip(batch["doc"], batch["low"], _shingles_of(batch["passage"])):
            yield pd.DataFrame({"shingle": own.view(np.int64), "doc": doc, "low": low, "place": np.arange(len(own))})


def _text_shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        at = 0
        for shingles, counts in shingle_batches(batch["text"]):
            firsts = np.repeat(batch["first"].to_numpy()[at : at + len(counts)], counts)
            at += len(counts)
            yield pd.DataFrame({"shingle": shingles.view(np.int64), "first": firsts})


def may_hold_more(known: np.ndarray, covered: np.ndarray) -> bool:
    """Whether a document can have a passage with a word not ``covered`` if it holds the
    ``known`` shingles, or some of them."""
    sums = np.append(0, np.cumsum(known - SIMILARITY))
    # The best end from each place on; a passage ends where that is no less than its beginning.
    best = np.maximum.accumulate(np.where(np.append(False, known), sums, -np.inf)[::-1])[::-1]
    begins = np.flatnonzero(known)
    ends = np.searchsorted(-best, 1e-9 - sums[begins], side="right") - 1
    begins, ends = begins[ends - begins >= LENGTH], ends[ends - begins >= LENGTH]
    new = np.append(0, np.cumsum(~covered))
    return bool((new[ends + SHINGLE_WORDS - 1] > new[begins]).any())


def compare_at_hand(
    doc: int, places: np.ndarray, shingles: np.ndarray, frequency: np.ndarray, firsts: np.ndarray
) -> tuple[list[tuple[int, int, int]], np.ndarray]:
    """Passages of a stretch that the holders at hand have, as (holder, begin, end), and the
    shingles whose other holders may have more.

    ``firsts`` has a row of holders for each of the ``places``.
    """
    covered = np.zeros(places.max() + SHINGLE_WORDS, bool)

    def known(chosen: np.ndarray) -> np.ndarray:
        return np.isin(np.arange(places.max() + 1), chosen)

    def possible(chosen: np.ndarray) -> bool:
        return may_hold_more(known(chosen), covered)

    earlier = firsts < doc
    some = earlier.any(axis=1)
    if not possible(places[some]):
        return [], shingles[:0]
    found, held = [], []
    holders, counts = np.unique(firsts[earlier], return_counts=True)
    for holder in holders[counts >= SIMILARITY * LENGTH].tolist():
        held.append((firsts == holder).any(axis=1))
        found += [(holder, begin, end) for begin, end in shared_runs(known(places[held[-1]]))]
    for _, begin, end in found:
        covered[begin:end] = True
    if not possible(places[some]):
        return found, shingles[:0]
    # Who has no shingle that a compared holder lacks has no other passage than that one.
    choices = [rarest(places[some], shingles[some], frequency[some], possible)]
    choices += [np.unique(shingles[some & ~own]) for own in held if not possible(places[own])]
    costs = dict(zip(shingles.tolist(), frequency.tolist()))
    return found, min(choices, key=lambda choice: sum(costs[shingle] for shingle in choice.tolist()))


COMPARED = "doc long, low int, shingle long, first long, begin int, end int"


def _compare_at_hand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc", "low", "shingle", "first", "begin", "end"]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32()]
    for batch in slices(batches):
        rows, known = [], batch.column("known")
        ends = np.cumsum(known.value_lengths().to_numpy(zero_copy_only=False)).tolist()
        columns = [column.to_numpy() for column in known.flatten().flatten()]
        ids = zip(batch.column("doc").to_pylist(), batch.column("low").to_pylist())
        for (doc, low), begin, end in zip(ids, [0, *ends], ends):
            places, shingles, frequency, *firsts = (column[begin:end] for column in columns)
            found, others = compare_at_hand(doc, places, shingles, frequency, np.stack(firsts, axis=1))
            rows += [(doc, low, None, first, low + a, low + b) for first, a, b in found]
            rows += [(doc, low, shingle, None, None, None) for shingle in others.tolist()]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def _verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Passages compared with the first document; rows of one come together, so it is read once."""
    for batch in (whole[i : i + ROWS_AT_ONCE] for whole in batches for i in range(0, len(whole), ROWS_AT_ONCE)):
        rows = []
        firsts = batch.drop_duplicates("first")
        texts = dict(zip(firsts["first"], map(np.unique, _shingles_of(firsts["text"]))))
        for doc, first, low, own in zip(batch["doc"], batch["first"], batch["low"], _shingles_of(batch["passage"])):
            other = texts[first]
            known = other[np.searchsorted(other[:-1], own)] == own if len(other) else np.zeros(len(own), bool)
            rows += [(doc, first, low + a, low + b) for a, b in shared_runs(known)]
        yield pd.DataFrame(rows, columns=["doc", "first", "begin", "end"])


def merged(groups: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same words of each group, in ranges that don't overlap."""
    # Each group gets a stretch of the number line for itself.
    shift = groups.astype(np.int64) << 32
    order = np.argsort(begins + shift, kind="stable")
    begins, reach = (begins + shift)[order], np.maximum.accumulate((ends + shift)[order])
    first = np.flatnonzero(np.concatenate([[True], begins[1:] >= reach[:-1]]))
    last = np.append(first[1:], len(begins)) - 1
    owners = groups[order][first]
    return owners, begins[first] - (owners << 32), reach[last] - (owners << 32)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        ranges = batch.column("ranges")
        groups = np.repeat(np.arange(len(batch)), ranges.value_lengths().to_numpy(zero_copy_only=False))
        owners, begins, ends = merged(groups, *(column.to_numpy() for column in ranges.flatten().flatten()))
        ids = [batch.column(name).take(pa.array(owners)) for name in ("doc", "first")]
        words = [pa.array(places, pa.int32()) for places in (begins, ends)]
        yield pa.RecordBatch.from_arrays(ids + words, ["doc", "first", "begin", "end"])


def first_holders(ranges: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Of (holder, begin, end), those with a word that no lower holder has in its ranges."""
    covered, kept = np.zeros(max(end for _, _, end in ranges), bool), []
    for first, begin, end in sorted(ranges):
        if not covered[begin:end].all():
            covered[begin:end] = True
            kept.append((first, begin, end))
    return kept


def _first_holders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (doc, *kept)
            for doc, ranges in zip(batch["doc"], batch["ranges"])
            for kept in first_holders([(r["first"], r["begin"], r["end"]) for r in ranges])
        ]
        yield pd.DataFrame(rows, columns=["doc", "first", "begin", "end"])


def repeated_passages(texts: DataFrame) -> DataFrame:
    """``doc``, ``first``, ``begin``, ``end``: passages of ``doc`` that ``first`` holds too.

    ``texts`` has ``doc``, a long that is unique for a document, and ``text``. The document
    with the least ``doc`` of those that share a passage keeps it and isn't listed for it.
    Later holders needn't be listed with each other: without the words listed, no document
    has a passage left that an earlier one holds.
    Words count from 0; ``end`` is the first word after the passage. Texts of fewer than
    50 words, null ones included, have no passages; repeats within a text don't count.
    """
    index = saved(texts.select("doc", "text").mapInPandas(_anchors, "anchor long, doc long, place int, once boolean"), "passage-anchors")
    holders = index.groupBy("anchor").agg(
        F.min("doc").alias("first"), F.max("doc").alias("last"), F.count_if("once").alias("frequency")
    )
    # Saved, so that its shuffle files are gone before the join writes its own.
    holders = saved(holders.filter("first < last").drop("last"), "passage-holders")
    linked = index.join(holders, "anchor")
    anchors = F.collect_list(F.struct("place", "anchor", "first", "frequency")).alias("anchors")
    held = saved(linked.groupBy("doc").agg(anchors).filter(F.size("anchors") >= FEWEST_ANCHORS), "passage-links")
    discard(index)
    discard(holders)
    candidates = saved(held.mapInArrow(_candidates, "doc long, first long, low int, high int"), "passage-candidates")
    whole = texts.select("doc", "text")
    form = "doc long, first long, begin int, end int"
    ranges = F.collect_list(F.struct("begin", "end"))

    def with_text(chosen: DataFrame, copies: DataFrame | None = None) -> DataFrame:
        own = chosen.groupBy("doc").agg(F.collect_set(F.struct("first", "low", "high")).alias("stretches"))
        own = own.join(copies, "doc", "left") if copies else own.withColumn("copies", F.lit(None))
        return own.join(whole, "doc")

    def compared(passages: DataFrame) -> DataFrame:
        pairs = passages.alias("passages").join(whole.alias("firsts"), F.col("passages.first") == F.col("firsts.doc"))
        return pairs.select("passages.*", "firsts.text").mapInPandas(_verify, form)

    runs = with_text(candidates.filter("first = doc")).mapInPandas(_runs, "run long, doc long, begin int")
    runs = saved(runs, "passage-runs")
    keepers = runs.groupBy("run").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).filter("first < last")
    exact = runs.join(keepers, "run").filter("doc <> first")
    exact = exact.select("doc", "first", "begin", (F.col("begin") + MIN_WORDS).alias("end"))
    exact = saved(exact.groupBy("doc", "first").agg(ranges.alias("ranges")).mapInArrow(_merge, form), "passage-copies")
    discard(runs)
    cut = "doc long, first long, low int, passage string"
    copies = F.collect_list(F.struct("first", "begin", "end")).alias("copies")
    others = with_text(candidates.filter("first <> doc"), exact.groupBy("doc").agg(copies))
    found = exact.unionByName(saved(compared(others.mapInPandas(_passages, cut)), "passage-near-copies"))

    known = held.join(found.groupBy("doc").agg(ranges.alias("found")), "doc", "left")
    left = saved(known.mapInArrow(_left_open, "doc long, low int, high int, anchor long"), "passage-open")
    earlier = held.select(F.explode("anchors.anchor").alias("anchor"), F.col("doc").alias("first"))
    earlier = earlier.join(left.select("anchor").distinct(), "anchor", "left_semi").distinct()
    # Of equal texts the first one holds all that the others do.
    different = texts.groupBy(text_key(F.col("text"))).agg(F.min("doc").alias("first")).select("first")
    earlier = earlier.join(different, "first", "left_semi")
    possible = earlier.select("first").distinct().join(whole.withColumnRenamed("doc", "first"), "first")
    stretches = with_text(left.withColumn("first", F.col("doc")))
    wanted = stretches.mapInPandas(_stretch_shingles, "shingle long, doc long, low int, place int")
    wanted = saved(wanted, "passage-shingles")
    shingles = possible.mapInPandas(_text_shingles, "shingle long, first long")
    shingles = shingles.join(wanted.select("shingle").distinct(), "shingle", "left_semi").distinct()
    shingles = saved(shingles, "passage-shingle-holders")
    part = F.pmod(F.xxhash64("first"), F.lit(AT_HAND))
    least = [F.min(F.when(part == n, F.col("first"))) for n in range(AT_HAND)]
    at_hand = [F.coalesce(first, F.lit(LAST)).alias(f"first_{n}") for n, first in enumerate(least)]
    known = wanted.join(shingles.groupBy("shingle").agg(F.count("*").alias("frequency"), *at_hand), "shingle")
    columns = ["place", "shingle", "frequency", *(f"first_{n}" for n in range(AT_HAND))]
    known = known.groupBy("doc", "low").agg(F.collect_list(F.struct(*columns)).alias("known"))
    near = saved(known.mapInArrow(_compare_at_hand, COMPARED), "passage-compared")
    pairs = near.select("doc", "low", "shingle").join(shingles, "shingle").filter("first < doc")
    pairs = pairs.select("doc", "first", "low").distinct()
    cut_out = stretches.mapInPandas(_passages, cut).drop("first")
    rest = compared(cut_out.join(pairs, ["doc", "low"]).select("doc", "first", "low", "passage"))
    rest = rest.unionByName(near.filter("shingle is null").select("doc", "first", "begin", "end"))
    rest = rest.groupBy("doc", "begin", "end").agg(F.min("first").alias("first"))
    rest = rest.groupBy("doc").agg(F.collect_list(F.struct("first", "begin", "end")).alias("ranges"))
    rest = rest.mapInPandas(_first_holders, form)
    return found.unionByName(rest).groupBy("doc", "first").agg(ranges.alias("ranges")).mapInArrow(_merge, form)


def cut_words(text: str, ranges: list) -> str:
    """``text`` without the words in ``ranges``, and without the white space after them."""
    places = [match.start() for match in re.finditer(WORD_PATTERN, text)] + [len(text)]
    kept, after = [], 0
    for begin, end in sorted(ranges):
        kept.append(text[after : max(after, places[begin])])
        after = max(after, places[end])
    return "".join([*kept, text[after:]])


def row_number_of(docs: DataFrame, text: str = "text") -> Column:
    """A key of a document from its id and text; repeated rows share it."""
    return F.xxhash64("doc_id", text_or_empty(F.col(text)))


def remove_repeated_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each repeated passage left in the first document only.

    All rows stay, some with a shorter text; null texts stay null. The other columns are
    as they were.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"), row_number_of(docs, text).alias("doc"))
    once = rows.select("doc", "text").filter(F.length("text") >= 2 * MIN_WORDS - 1)
    ranges = repeated_passages(once).groupBy("doc").agg(F.collect_set(F.struct("begin", "end")).alias("ranges"))

    def cut(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        return pd.Series(
            [t if r is None else cut_words(t, [(x["begin"], x["end"]) for x in r]) for t, r in zip(texts, ranges)]
        )

    # Not deterministic in name only: else Spark cuts again for a filter on the text, in a second worker.
    shorter = F.pandas_udf(cut, "string").asNondeterministic()("text", "ranges")
    return rows.join(ranges, "doc", "left").select(
        F.col("row").withField(text, F.when(F.col("ranges").isNull(), F.col("text")).otherwise(shorter)).alias("row")
    ).select("row.*")


def document_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that several documents share: where they repeat, and which document keeps them."""
    docs = read(spark, data_dir, "documents")
    texts = docs.select("doc_id", "text", row_number_of(docs).alias("doc"))
    found = repeated_passages(texts)
    ids = texts.groupBy("doc").agg(F.min("doc_id").alias("doc_id"))
    keepers = ids.toDF("first", "kept_in_doc_id")
    return found.join(ids, "doc").join(keepers, "first").select(
        "doc_id", "kept_in_doc_id", F.col("begin").alias("begin_word"), F.col("end").alias("end_word")
    )
