"""Fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), in built-in functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.frames import select_id_and_text

# A word of a script that writes spaces, in parts of up to 32 characters, or any other character.
WORD_PATTERN = r"[\x{21}-\x{9F}\x{A1}-\x{DFF}\x{1E00}-\x{1FFF}]{1,32}|[^\s\x{A0}]"
# Every character but white space.
CHARACTER_PATTERN = r"\S"
# The lowest bits of a hash make room for its distance from the end of a window.
_POSITION_BITS = 12
_NUM_POSITIONS = 1 << _POSITION_BITS
_FINGERPRINT_SCHEMA = "array<struct<position: int, hash: bigint>>"


@dataclass(frozen=True)
class Winnowing:
    """Hash every run of ``gram`` tokens, and keep the lowest hash in every ``window`` of them.

    Texts that share ``guarantee`` tokens in a row share a hash, at positions inside that passage,
    and no passage of fewer than ``gram`` tokens gives a match. About two in ``window + 1`` hashes
    are kept. ``tokens`` is the pattern of one token; what lies between tokens does not count.
    """

    gram: int = 4
    window: int = 6
    tokens: str = WORD_PATTERN

    def __post_init__(self) -> None:
        if not (0 < self.gram < 64 and 0 < self.window <= _NUM_POSITIONS):
            raise ValueError(
                f"A gram has 1 to 63 tokens, and a window 1 to {_NUM_POSITIONS} grams."
            )

    @property
    def guarantee(self) -> int:
        """The length in tokens from which a shared passage is always found."""
        return self.gram + self.window - 1

    def fingerprint(self, text: Column) -> Column:
        """The kept hashes as ``(position, hash)``, by the position of their first token, from 0.

        Of equal hashes in a window the rightmost is kept. A text shorter than a gram or a window
        counts as one, and a null text or one without tokens has an empty fingerprint.
        """
        return _let(self.gram_hashes(text), self._select)

    def gram_hashes(self, text: Column) -> Column:
        """The rolling hash of each gram: the exclusive or of its tokens' hashes, each rotated.

        Built-in functions cannot carry a hash from one position to the next. They roll it over
        whole arrays instead: grams of twice the length come from joining each with a later one.
        """

        def of_length(singles: Column, length: int) -> Column:
            if length == 1:
                return singles
            if length % 2:
                return _let(
                    of_length(singles, length - 1),
                    lambda heads: _zip_with_offset(
                        heads, singles, length - 1, _make_hash_combiner(1)
                    ),
                )
            half = length // 2
            return _let(
                of_length(singles, half),
                lambda halves: _zip_with_offset(
                    halves, halves, half, _make_hash_combiner(half)
                ),
            )

        tokens = F.regexp_extract_all(
            F.coalesce(text, F.lit("")), F.lit(self.tokens), 0
        )
        singles = _pad_array(
            F.transform(tokens, lambda token: F.xxhash64(token)), self.gram, 0
        )
        grams = _let(singles, lambda hashes: of_length(hashes, self.gram))
        return F.transform(grams, lambda each: each.bitwiseAND(2**63 - _NUM_POSITIONS))

    def _select(self, hashes: Column) -> Column:
        """Widen windows by doubling; the low bits of a minimum count the places to its right."""
        minima, width = _pad_array(hashes, self.window, 2**63 - _NUM_POSITIONS), 1
        while width < self.window:
            step = min(width, self.window - width)
            minima = _let(minima, _make_window_min_step(step))
            width += step
        positions = F.transform(
            minima,
            lambda low, at: (
                at + (width - 1) - low.bitwiseAND(_NUM_POSITIONS - 1)
            ).cast("int"),
        )
        marks = F.transform(
            F.array_distinct(positions),
            lambda at: F.struct(at, F.shiftright(F.get(hashes, at), _POSITION_BITS)),
        )
        return marks.cast(_FINGERPRINT_SCHEMA)


def fingerprint_documents(
    documents: DataFrame, winnowing: Winnowing = Winnowing()
) -> DataFrame:
    """``(doc_id, fingerprint)`` for each row, repeated or without an id alike, with no shuffle."""
    fingerprint = winnowing.fingerprint(F.col("text")).alias("fingerprint")
    return select_id_and_text(documents).select("doc_id", fingerprint)


def jaccard_similarity(one: Column, other: Column) -> Column:
    """The Jaccard index of the hashes of two fingerprints; 1 if both are empty."""
    shared = F.size(F.array_intersect(one["hash"], other["hash"]))
    total = F.size(F.array_union(one["hash"], other["hash"]))
    return F.coalesce(F.try_divide(shared, total), F.lit(1.0))


def find_matching_positions(one: Column, other: Column) -> Column:
    """``(position, other_position)`` for each mark of ``one`` whose hash ``other`` has too.

    The other position is that of the first mark with the hash.
    """

    def located(mark: Column) -> Column:
        partner = F.get(
            other, F.array_position(other["hash"], mark["hash"]).cast("int") - 1
        )
        return F.struct(
            mark["position"].alias("position"),
            partner["position"].alias("other_position"),
        )

    return F.filter(
        F.transform(one, located), lambda pair: pair["other_position"].isNotNull()
    )


def format_fingerprint(fingerprint: Column) -> Column:
    """A fingerprint as ``position:HASH`` entries, separated by spaces."""
    entries = F.transform(
        fingerprint,
        lambda mark: F.concat(
            mark["position"].cast("string"), F.lit(":"), F.hex(mark["hash"])
        ),
    )
    return F.array_join(entries, " ")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with ``value`` computed once however often the body reads it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _pad_array(values: Column, length: int, filler: int) -> Column:
    """Fill up an array that is too short, unless it is empty."""

    def fill(short: Column) -> Column:
        filling = F.array_repeat(F.lit(filler).cast("long"), length - F.size(short))
        too_short = F.size(short).between(1, length - 1)
        return F.when(too_short, F.concat(short, filling)).otherwise(short)

    return _let(values, fill)


def _zip_with_offset(
    values: Column,
    later: Column,
    step: int,
    combine: Callable[[Column, Column], Column],
) -> Column:
    """Combine each value with the one of ``later`` that is ``step`` places on, if there is one."""
    ahead = F.slice(later, step + 1, F.greatest(F.size(later) - step, F.lit(0)))
    return F.transform(ahead, lambda value, place: combine(F.get(values, place), value))


def _make_hash_combiner(n_tokens: int) -> Callable[[Column, Column], Column]:
    def roll(head: Column, tail: Column) -> Column:
        rotated = F.shiftleft(head, n_tokens).bitwiseOR(
            F.shiftrightunsigned(head, 64 - n_tokens)
        )
        return rotated.bitwiseXOR(tail)

    return roll


def _make_window_min_step(step: int) -> Callable[[Column], Column]:
    def lower(left: Column, right: Column) -> Column:
        return F.call_function("if", left + step < right, left + step, right)

    return lambda minima: _zip_with_offset(minima, minima, step, lower)
