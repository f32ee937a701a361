"""Finds credentials in texts, with column expressions only.

Three patterns catch credentials by their form. A fourth search looks for random
strings: over every long run of token characters slides a window whose Shannon
entropy is kept up to date from the counts of the characters that enter and
leave it. What is random enough for its character class is reported, unless the
allow list knows its form.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Kind:
    """A pattern; a match counts when its second group, if there is one, has ``value_length`` characters."""
    name: str
    pattern: str
    value_length: int = 0


KINDS = (
    Kind("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8),
    Kind("access", r"AKIA[A-Z0-9]{12,}"),
    Kind("hex", r"[0-9a-f]{32,}"),
)
#: Runs of token characters that are long enough to be a random key.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Characters in the sliding window.
WINDOW = 20
#: Character classes, the narrowest first, and the entropy in bits a character that a window of them must reach.
CLASSES = (("^[0-9]+$", 99.0), ("^[0-9a-fA-F]+$", 3.1), ("^[A-Za-z]+$", 3.5), ("^[A-Za-z0-9]+$", 3.6), (".", 3.8))
#: Forms that look random and are not secret: UUIDs, dates, and placeholders.
ALLOWED = (r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$", r"^[0-9/_=+-]+$", r"(?i)example|placeholder|xxxx")
#: Letters in the case that words, paths and names in camel case have.
WORD_CASE = r"(?:[A-Z]++(?![a-z])|[a-z]*+(?:[A-Z][a-z]{2,}+)*+)"
WORDS = rf"^{WORD_CASE}(?:[/_=+-]++{WORD_CASE})*+$"
#: Letters that make up about a twelfth of running words, but a third of random ones.
RARE = "[bjkqvwxyzBJKQVWXYZ]"
#: Words have less than one rare letter in so many.
RARE_ONE_IN = 4
FOUND = "array<struct<start:int,end:int,kind:string,found:string>>"


def located(text: Column, pattern: str, name: str) -> Column:
    """Every match of ``pattern``, leftmost first and without overlaps: ``start, end`` in code points, and ``found``.

    What lies between the matches gives their places.
    """
    between = F.transform(F.split(text, pattern, -1), F.length)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    start = F.struct(F.lit(0).alias("at"),
                     F.array().cast(FOUND).alias("spans"))

    def add(state: Column, match: Column) -> Column:
        begin = state["at"] + match["between"]
        end = begin + F.length(match["found"])
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(F.struct(
            begin.alias("start"), end.alias("end"), F.lit(name).alias("kind"), match["found"].alias("found")))).alias("spans"))

    pairs = F.arrays_zip(between.alias("between"), found.alias("found"))
    return F.aggregate(F.slice(pairs, F.lit(1), F.size(found)), start, add, lambda s: s["spans"])


def highest_entropy(run: Column) -> Column:
    """Highest Shannon entropy, in bits a character, of any window of ``WINDOW`` characters of ``run``."""
    chars = F.split(run, "")
    letters = F.array_distinct(chars)
    # Arrays of one element keep what they hold from being computed again for every character.
    places = F.element_at(F.transform(F.array(letters), lambda known: F.transform(chars, lambda c: F.array_position(known, c).cast("int"))), 1)
    weight = lambda n: F.when(n > 0, n * F.log2(n)).otherwise(F.lit(0.0))
    start = F.struct(F.array_repeat(F.lit(0), F.size(letters)).alias("counts"), F.lit(0.0).alias("sum"),
                     F.lit(float(WINDOW * 20)).alias("least"), F.lit(0).alias("seen"))

    def slide(state: Column, place: Column, places: Column) -> Column:
        leaving = F.when(state["seen"] >= WINDOW, F.element_at(places, state["seen"] - (WINDOW - 1))).otherwise(F.lit(0))
        entered, left = F.element_at(state["counts"], place), F.element_at(state["counts"], F.greatest(leaving, F.lit(1)))
        change = F.when(leaving == place, F.lit(0.0)).otherwise(
            weight(entered + 1) - weight(entered) + F.when(leaving > 0, weight(left - 1) - weight(left)).otherwise(F.lit(0.0)))
        total = state["sum"] + change
        counts = F.transform(state["counts"], lambda n, i: n + (i + 1 == place).cast("int") - (i + 1 == leaving).cast("int"))
        least = F.when(state["seen"] >= WINDOW - 1, F.least(state["least"], total)).otherwise(state["least"])
        return F.struct(counts.alias("counts"), total.alias("sum"), least.alias("least"), (state["seen"] + 1).alias("seen"))

    bits = lambda state: F.log2(F.lit(float(WINDOW))) - state["least"] / WINDOW
    return F.element_at(F.transform(F.array(places), lambda p: F.aggregate(p, start, lambda state, place: slide(state, place, p), bits)), 1)


def is_allowed(run: Column) -> Column:
    """Whether ``run`` has a known form, or the case and the letters of words."""
    rare = F.length(run) - F.length(F.regexp_replace(run, RARE, ""))
    return run.rlike("|".join(f"(?:{pattern})" for pattern in ALLOWED)) | (run.rlike(WORDS) & (rare * RARE_ONE_IN < F.length(run)))


def is_random(run: Column) -> Column:
    needed = F.coalesce(*[F.when(run.rlike(pattern), F.lit(bits)) for pattern, bits in CLASSES])
    return F.when(is_allowed(run) | (needed > WINDOW) | (F.length(run) < WINDOW), F.lit(False)).otherwise(highest_entropy(run) >= needed)


def matching_spans(text: Column, pattern: str, name: str, keep) -> Column:
    """Located matches that ``keep`` accepts; a text without any match is read once only."""
    return F.when(text.rlike(pattern), F.filter(located(text, pattern, name), keep)).otherwise(F.array().cast(FOUND))


def pattern_spans(text: Column) -> Column:
    """Matches of ``KINDS`` whose value is long enough."""
    def long_enough(kind: Kind):
        if not kind.value_length:
            return lambda span: F.lit(True)
        return lambda span: F.length(F.regexp_extract(span["found"], kind.pattern, 2)) >= kind.value_length

    return F.concat(*[matching_spans(text, kind.pattern, kind.name, long_enough(kind)) for kind in KINDS])


def uncovered(run: Column, known: Column) -> Column:
    """The parts of ``run`` outside the spans ``known``, which are ordered by start."""
    def part(start: Column, end: Column) -> Column:
        found = F.substring(run["found"], start - run["start"] + 1, end - start)
        return F.when(start < end, F.array(F.struct(start.alias("start"), end.alias("end"), run["kind"].alias("kind"), found.alias("found")))
                      ).otherwise(F.array()).cast(FOUND)

    def cut(state: Column, span: Column) -> Column:
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["parts"], part(state["at"], span["start"])).alias("parts"))

    start = F.struct(run["start"].alias("at"), F.array().cast(FOUND).alias("parts"))
    return F.aggregate(known, start, cut, lambda s: F.concat(s["parts"], part(s["at"], run["end"])))


def random_spans(text: Column, known: Column) -> Column:
    """Strings that look random, but for what the spans ``known`` cover of them.

    What is left of a string beside a known credential counts if it looks random by
    itself; where it is too short to tell, the whole string decides, and words stay.
    """
    def fresh(run: Column, ordered: Column) -> Column:
        touching = F.filter(ordered, lambda k: (k["start"] < run["end"]) & (run["start"] < k["end"]))
        rest = lambda p: F.when(F.length(p["found"]) >= WINDOW, is_random(p["found"])).otherwise(~is_allowed(p["found"]) & is_random(run["found"]))
        alone = F.when(is_random(run["found"]), F.array(run)).otherwise(F.array()).cast(FOUND)
        return F.when(F.size(touching) == 0, alone).otherwise(F.filter(uncovered(run, touching), rest))

    runs = located(text, CANDIDATE, "random")
    # The array of one element keeps the known spans from being searched again for every string.
    found = F.transform(F.array(F.sort_array(known)), lambda ordered: F.transform(runs, lambda run: fresh(run, ordered)))
    return F.when(text.rlike(CANDIDATE), F.flatten(F.flatten(found))).otherwise(F.array().cast(FOUND))


def secret_spans(text: str | Column) -> Column:
    """All credentials in ``text`` as an array of ``start, end, kind``, ordered by start, then kind.

    Places count code points, the end exclusive. Kinds come in the order
    ``assign, access, hex, random``, and spans of different patterns may overlap;
    a random string is reported only where no pattern matches.
    A null or empty text gives an empty array.
    """
    text = F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit(""))
    known = pattern_spans(text)
    spans = F.concat(known, random_spans(text, known))
    order = F.array(*[F.lit(k.name) for k in KINDS], F.lit("random"))
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("order"), s["end"].alias("end"), s["kind"].alias("kind")))
    return F.transform(F.sort_array(keyed), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))


def described(spans: str | Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with ``mark`` in place of every span; overlapping spans share one mark. Null stays null."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(state: Column, span: Column) -> Column:
        part = F.when(span["start"] >= state["at"], F.array(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark)))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["parts"], F.coalesce(part, F.array().cast("array<string>"))).alias("parts"))

    rest = lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text)
