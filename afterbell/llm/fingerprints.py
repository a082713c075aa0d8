"""Document fingerprints by one-permutation MinHash, in built-in functions only and without a shuffle.

Each word shingle is hashed once. The hash's high bits choose a bin, which keeps its smallest hash (Li, Owen and
Zhang, 2012). An empty bin copies the first filled bin on its own pseudo-random probe path (optimal densification:
Shrivastava, 2017). Only the low bits of each bin are stored, and ``likeness`` corrects for the chance that they
agree by accident (Li and König, 2010).
"""

import hashlib
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afterbell.llm.expressions import constant, let, text_or_empty

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Bins are packed into units of this many bits, each written as a fixed number of hex digits.
_UNIT_BITS = 32
_UNIT_DIGITS = _UNIT_BITS // 4
# Probes that are followed one by one. Where all miss, few bins are filled and it is cheaper to rank those.
_DIRECT_PROBES = 8


@dataclass(frozen=True)
class OnePermutationMinHash:
    """A fingerprint format. Fingerprints compare only with those of an equal format."""

    bins: int = 128
    bits: int = 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if self.bins.bit_count() != 1 or not _UNIT_BITS <= self.bins <= 1024:
            raise ValueError("bins must be a power of two from 32 to 1024")
        if self.bits not in (1, 2, 4, 8, 16):
            raise ValueError("bits must be 1, 2, 4, 8 or 16")
        if self.shingle_words < 1:
            raise ValueError("a shingle needs at least one word")

    def fingerprint(self, text: Column) -> Column:
        """The fingerprint of a whole text, as ``bins * bits / 4`` hex digits.

        Case and the kind of white space do not count. A text shorter than a shingle is one shingle, so null, empty
        and blank texts share one fingerprint.
        """
        words = F.regexp_extract_all(
            F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
        )
        minima = let(
            F.sort_array(let(words, self._shingle_hashes)), self._first_of_each_bin
        )
        return let(let(minima, self._densify), self._pack)

    def likeness(self, left: Column, right: Column) -> Column:
        """The Jaccard similarity that two fingerprints suggest, from 0 to 1; null if either is null."""
        lowest_bits = sum(1 << shift for shift in range(0, _UNIT_BITS, self.bits))

        def unit(fingerprint: Column, index: Column) -> Column:
            return F.conv(
                fingerprint.substr(index * _UNIT_DIGITS + 1, F.lit(_UNIT_DIGITS)),
                16,
                10,
            ).cast("long")

        def differing_bins(difference: Column) -> Column:
            folded = reduce(
                Column.bitwiseOR,
                (F.shiftright(difference, shift) for shift in range(self.bits)),
            )
            return F.bit_count(folded.bitwiseAND(lowest_bits))

        differing = F.aggregate(
            self._units(),
            F.lit(0),
            lambda total, index: total
            + let(unit(left, index).bitwiseXOR(unit(right, index)), differing_bins),
        )
        by_chance = 2.0**-self.bits
        corrected = (1 - differing / self.bins - by_chance) / (1 - by_chance)
        return let(
            corrected, lambda estimate: F.when(estimate < 0, 0.0).otherwise(estimate)
        )

    def probe_paths(self) -> list[list[int]]:
        """For each bin, all bins in the order in which it probes them, beginning with itself."""

        def order(start: int, target: int) -> bytes:
            return (
                b""
                if start == target
                else hashlib.sha256(f"{start}:{target}".encode()).digest()
            )

        return [
            sorted(range(self.bins), key=lambda target: order(start, target))
            for start in range(self.bins)
        ]

    def _shingle_hashes(self, words: Column) -> Column:
        starts = F.sequence(
            F.lit(0), F.greatest(F.size(words) - self.shingle_words, F.lit(0))
        )
        return F.transform(
            starts,
            lambda at: F.xxhash64(
                *(F.get(words, at + i) for i in range(self.shingle_words))
            ),
        )

    def _bin(self, value: Column) -> Column:
        return (
            F.shiftright(value, 65 - self.bins.bit_length()).cast("int")
            + self.bins // 2
        )

    def _first_of_each_bin(self, ascending: Column) -> Column:
        return F.filter(
            ascending,
            lambda value, i: (i == 0)
            | (self._bin(value) != self._bin(F.get(ascending, i - 1))),
        )

    def _slots(self, minima: Column) -> Column:
        """One element per bin: its minimum, or null."""

        def gap(length: Column) -> Column:
            return F.array_repeat(F.lit(None).cast("long"), length)

        def after_gap(value: Column, i: Column) -> Column:
            previous = F.coalesce(self._bin(F.get(minima, i - 1)), F.lit(-1))
            return F.concat(gap(self._bin(value) - previous - 1), F.array(value))

        trailing = gap(self.bins - 1 - self._bin(F.element_at(minima, -1)))
        return F.concat(F.flatten(F.transform(minima, after_gap)), trailing)

    def _densify(self, minima: Column) -> Column:
        routes = [
            {"path": path, "step_of": sorted(range(self.bins), key=path.__getitem__)}
            for path in self.probe_paths()
        ]

        def first_filled(slots: Column, route: Column) -> Column:
            earliest = F.array_min(
                F.transform(minima, lambda value: route["step_of"][self._bin(value)])
            )
            return F.coalesce(
                *(
                    slots[route["path"][step]]
                    for step in (*range(_DIRECT_PROBES), earliest)
                )
            )

        table = constant(routes, "array<struct<path: array<int>, step_of: array<int>>>")
        return let(
            self._slots(minima),
            lambda slots: F.transform(table, lambda route: first_filled(slots, route)),
        )

    def _units(self) -> Column:
        return F.sequence(F.lit(0), F.lit(self.bins * self.bits // _UNIT_BITS - 1))

    def _pack(self, values: Column) -> Column:
        per_unit = _UNIT_BITS // self.bits
        mask = (1 << self.bits) - 1

        def digits(unit: Column) -> Column:
            fields = (
                F.shiftleft(values[unit * per_unit + i].bitwiseAND(mask), i * self.bits)
                for i in range(per_unit)
            )
            return F.lpad(F.hex(reduce(Column.bitwiseOR, fields)), _UNIT_DIGITS, "0")

        return F.lower(F.array_join(F.transform(self._units(), digits), ""))


def fingerprint_documents(
    docs: DataFrame, scheme: OnePermutationMinHash = OnePermutationMinHash()
) -> DataFrame:
    """``doc_id`` and ``fingerprint`` for each row of ``docs``.

    Rows are independent: null ids and repeated rows each get their own result, and no rows give none. A null text
    is the empty text, and a long one is read to its end. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select(
        "doc_id", scheme.fingerprint(text_or_empty()).alias("fingerprint")
    )
