"""Compares document versions by invertible Bloom lookup sketches of their paragraphs.

A text's paragraphs are cut into phrases, and the digest of each phrase is added to three
cells of a small table. Subtracting the tables of two versions cancels what they share.
A cell that then holds a single digest gives it away; taking that digest out of its other
cells uncovers more, until all digests in which the versions differ are known. If cells
remain in which digests overlap, their counts tell about how many differ, and the
comparison is repeated with a table large enough for them.

The tables of many documents lie side by side in one array, so that a step works on all
of them at once.
"""

from __future__ import annotations

import base64

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A phrase ends at a line break, or at a space behind one of these. That depends on the
#: text alone, so an edit changes only the phrases around it.
CLOSING = np.isin(np.arange(256), list(b"dns.,;:!?|#"))
MAX_PHRASE = 120
BASE_THIRD = 8  # cells in a third of the smallest table
SLICE_BYTES = 2_000_000  # texts compared in one step, unless one row alone has more


def _mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


ODD = np.uint64(0x9E3779B97F4A7C15)
#: One random number for each byte value at each place of a phrase; their sum is its hash.
CODES = _mix(np.arange(1, MAX_PHRASE * 256 + 1, dtype=np.uint64) * ODD)
SPREAD = _mix(np.arange(1, 4, dtype=np.uint64)) | np.uint64(1)


def _ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``count`` of them, one range after the other."""
    return np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)


def _inner_cuts(run: np.ndarray) -> np.ndarray:
    """Where to cut a long run, such as text without spaces.

    A cut follows any eight bytes with a certain hash, on average one in 32, so an edit moves
    only the cuts beside it. Pieces that are still too long are cut at equal steps.
    """
    windows = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(run, 8)).view("<u8").ravel()
    cuts = np.r_[0, np.flatnonzero(_mix(windows) >> np.uint64(59) == 0) + 8]
    cuts = cuts[cuts < len(run)]
    more = (np.diff(cuts, append=len(run)) - 1) // MAX_PHRASE + 1
    return np.repeat(cuts, more) + _ranges(np.zeros_like(more), more) * MAX_PHRASE


def phrase_digests(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The digests of all phrases and the text each belongs to, in order of the texts.

    Text ``i`` is ``data[bounds[i]:bounds[i + 1]]`` in UTF-8. Repeats of a phrase in one
    text get digests of their own.
    """
    if not len(data):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    begins = np.zeros(len(data) + 1, dtype=bool)
    begins[1:] = data == 10
    begins[2:] |= (data[1:] == 32) & CLOSING[data[:-1]]
    begins[bounds] = True
    starts = np.flatnonzero(begins[:-1])
    lengths = np.diff(starts, append=len(data))
    for i in np.flatnonzero(lengths > MAX_PHRASE):
        begins[starts[i] + _inner_cuts(data[starts[i]:starts[i] + lengths[i]])] = True
    starts = np.flatnonzero(begins[:-1])
    place = np.arange(len(data)) - np.repeat(starts, np.diff(starts, append=len(data)))
    digests = np.add.reduceat(CODES[place * 256 + data], starts)
    text = np.searchsorted(bounds, starts, side="right") - 1

    keys = _mix(digests + text.astype(np.uint64) * ODD)
    order = np.argsort(keys)
    keys, at = keys[order], np.arange(len(keys))
    repeat = at - np.maximum.accumulate(np.where(np.r_[True, keys[1:] != keys[:-1]], at, 0))
    digests[order] += repeat.astype(np.uint64) * ODD
    return _mix(digests), text


class Sketches:
    """Tables side by side: the number, sum and checksum sum of each cell's digests.

    Table ``i`` has three parts of ``thirds[i]`` cells; a digest has one cell in each.
    """

    def __init__(self, thirds: np.ndarray):
        self.thirds = thirds
        self.first = np.cumsum(3 * thirds) - 3 * thirds
        self.cells = np.zeros((3, int(3 * thirds.sum())), dtype=np.uint64)

    def places(self, digests: np.ndarray, table: np.ndarray) -> np.ndarray:
        third = self.thirds[table][:, None]
        within = (digests[:, None] * SPREAD >> np.uint64(32)) * third.astype(np.uint64) >> np.uint64(32)
        return within.astype(np.int64) + self.first[table][:, None] + np.arange(3) * third

    def add(self, digests: np.ndarray, table: np.ndarray, signs: np.ndarray) -> np.ndarray:
        """Add digests to their tables, or take out those whose sign is -1."""
        places, signs = self.places(digests, table).ravel(), signs.view(np.uint64)
        for row, values in zip(self.cells, (signs, digests * signs, _mix(digests) * signs)):
            np.add.at(row, places, np.repeat(values, 3))
        return places

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Take out every digest that can be told: digests, their tables and signs."""
        owner = np.repeat(np.arange(len(self.thirds)), 3 * self.thirds)
        pure, visit = np.zeros(len(owner), dtype=bool), np.zeros(len(owner), dtype=np.int64)
        found = [(np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64))]
        places = np.arange(len(owner))
        while len(places):
            count, total, check = self.cells[:, places]
            single = np.abs(count.view(np.int64)) == 1
            places, count, digests, check = places[single], count[single], (total * count)[single], check[single]
            told = _mix(digests) * count == check
            places, signs, digests = places[told], count[told].view(np.int64), digests[told]
            # A digest alone in several of its cells is taken from the first of them.
            pure[places] = True
            cells = self.places(digests, owner[places])
            once = cells[np.arange(len(cells)), pure[cells].argmax(axis=1)] == places
            pure[places] = False
            found.append((digests[once], owner[places[once]], signs[once]))
            places = self.add(digests[once], owner[places[once]], -signs[once])
            visit[places] = np.arange(len(places))  # of several visits to a cell, one counts
            places = places[visit[places] == np.arange(len(places))]
        return tuple(np.concatenate(part) for part in zip(*found))

    def overlapping(self) -> tuple[np.ndarray, np.ndarray]:
        """The tables that are not empty, and about how many digests each still holds.

        Where added and removed digests fall at random, the squares of a part's counts
        add up to the number of digests, but for what an uneven balance adds.
        """
        count = self.cells[0].view(np.int64)
        left = np.flatnonzero(np.logical_or.reduceat(self.cells.any(axis=0), self.first))
        squares = np.add.reduceat(count * count, self.first)[left] / 3
        balance = np.add.reduceat(count, self.first)[left] / 3
        third = self.thirds[left]
        return left, np.maximum((squares - balance ** 2 / third) / (1 - 1 / third), np.abs(balance))


def differing_digests(digests: np.ndarray, text: np.ndarray, base: Sketches, one: np.ndarray,
                      other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digests that only one text of a pair has: digests, pairs, and 1 or -1.

    Pair ``i`` compares the texts ``one[i]`` and ``other[i]``; ``base`` holds the smallest
    table of every text. Pairs that it cannot tell apart get larger tables.
    """
    known = []
    first = np.searchsorted(text, np.arange(len(base.thirds) + 1))
    pairs = np.arange(len(one))
    tables = Sketches(base.thirds[one])
    by_text = base.cells.reshape(3, len(base.thirds), -1)
    tables.cells = (by_text[:, one] - by_text[:, other]).reshape(3, -1)
    while True:
        found, table, signs = tables.peel()
        left, remaining = tables.overlapping()
        done = np.ones(len(pairs), dtype=bool)
        done[left] = False
        known.append((found[done[table]], pairs[table[done[table]]], signs[done[table]]))
        if not len(left):
            return tuple(np.concatenate(part) for part in zip(*known))
        needed = remaining + np.bincount(table, minlength=len(pairs))[left]
        pairs = pairs[left]
        tables = Sketches(np.maximum(2 * tables.thirds[left], np.ceil(needed * 2 / 3).astype(np.int64)))
        for side, sign in ((one[pairs], 1), (other[pairs], -1)):
            count = first[side + 1] - first[side]
            members = digests[_ranges(first[side], count)]
            tables.add(members, np.repeat(np.arange(len(pairs)), count), np.full(len(members), sign))


def _lists(values: np.ndarray, owner: np.ndarray, size: int) -> pa.Array:
    """``size`` lists: the values of each owner."""
    ends = np.cumsum(np.bincount(owner, minlength=size))
    return pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()),
                                    pa.array(values[np.argsort(owner, kind="stable")].view(np.int64)))


def _compare(columns: list[pa.Array]) -> pa.Array:
    """The first column's fingerprints and their comparison with the other columns."""
    rows, others = len(columns[0]), len(columns) - 1
    joined = pa.concat_arrays(columns)
    bounds = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset:][:len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", dtype=np.uint8)[bounds[0]:bounds[-1]]
    digests, text = phrase_digests(data, bounds - bounds[0])
    base = Sketches(np.full(len(joined), BASE_THIRD))
    base.add(digests, text, np.ones(len(digests), dtype=np.int64))
    counts = np.bincount(text, minlength=len(joined))
    tables = base.cells.reshape(3, len(joined), -1).transpose(1, 0, 2)
    prints = pa.array([f"{n}:{base64.b64encode(table.tobytes()).decode()}"
                       for n, table in zip(counts.tolist(), tables)], pa.string())

    pairs = rows * others
    one, other = np.tile(np.arange(rows), others), np.arange(rows, rows + pairs)
    found, pair, signs = differing_digests(digests, text, base, one, other)
    likeness = 1 - np.bincount(pair, minlength=pairs) / np.maximum(counts[one] + counts[other], 1)
    versions = pa.StructArray.from_arrays(
        [prints[rows:], pa.array(likeness), _lists(found[signs > 0], pair[signs > 0], pairs),
         _lists(found[signs < 0], pair[signs < 0], pairs)], names=["fingerprint", "likeness", "removed", "added"])
    by_row = versions.take(pa.array(np.arange(pairs).reshape(others, rows).T.ravel()))
    return pa.StructArray.from_arrays(
        [prints[:rows], pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * others, pa.int32()), by_row)],
        names=["fingerprint", "versions"])


def fingerprint_likeness(one: Column, other: Column) -> Column:
    """The likeness of two texts from their stored fingerprints alone, from 0 to 1.

    Exact for texts that differ in few phrases; where their digests overlap too much to be
    told apart, their number is estimated. Null if either fingerprint is.
    """
    @F.pandas_udf("double")
    def compared(ones: pd.Series, others: pd.Series) -> pd.Series:
        known = np.flatnonzero(ones.notna() & others.notna())
        result = np.full(len(ones), np.nan)
        if len(known):
            counts, cells = zip(*(zip(*map(_stored, side.iloc[known])) for side in (ones, others)))
            tables = Sketches(np.full(len(known), BASE_THIRD))
            tables.cells = (np.array(cells[0]) - np.array(cells[1])).transpose(1, 0, 2).reshape(3, -1)
            _, table, _ = tables.peel()
            differing = np.bincount(table, minlength=len(known)).astype(float)
            left, remaining = tables.overlapping()
            differing[left] += remaining
            total = np.array(counts[0]) + np.array(counts[1])
            result[known] = np.clip(1 - differing / np.maximum(total, 1), 0, 1)
        return pd.Series(result)
    return F.nullif(compared(one, other), F.lit(float("nan")))


def _stored(fingerprint: str) -> tuple[int, np.ndarray]:
    """The number of phrases and the cells that a fingerprint holds."""
    count, cells = fingerprint.split(":")
    return int(count), np.frombuffer(base64.b64decode(cells), dtype=np.uint64).reshape(3, -1)


VERSION = ("struct<fingerprint: string, versions: array<struct<fingerprint: string, likeness: double, "
           "removed: array<bigint>, added: array<bigint>>>>")


def compare_versions(rows: DataFrame, text_col: str, version_cols: list[str],
                     result_col: str = "sketch") -> DataFrame:
    """``rows`` with a struct: the text's fingerprint and its comparison with each version.

    ``likeness`` is the share of phrases in common, from 0 to 1; ``removed`` and
    ``added`` hold the digests of the others. Null texts count as empty, and two empty
    texts are alike. A column already named ``result_col`` is replaced.
    """
    @F.arrow_udf(VERSION)
    def compared(texts: pa.Array) -> pa.Array:
        columns = [column.cast(pa.large_binary()) for column in texts.flatten()]
        size = sum(np.diff(np.frombuffer(c.buffers()[1], dtype=np.int64)[c.offset:][:len(c) + 1]) for c in columns)
        step = np.cumsum(size) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(step)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([_compare([c[low:high] for c in columns]) for low, high in zip(cuts, cuts[1:])])

    texts = F.struct(*[F.coalesce(F.col(c), F.lit("")).alias(f"t{i}")
                       for i, c in enumerate([text_col, *version_cols])])
    return rows.withColumn(result_col, compared(texts))
