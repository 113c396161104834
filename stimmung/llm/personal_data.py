"""Personal data: patterns propose spans, checksums confirm them, and words nearby adjust the score.

Everything is a column expression, evaluated by Spark in one pass over each text. Positions count
characters from 0 and an end is past the span. A pattern's matches and the text between them come
from the same pattern, so positions follow from running lengths.

========  ==========================================================  =========================
kind      pattern                                                     confirmed by
========  ==========================================================  =========================
email     a local part, ``@`` and a domain with a dot                 nothing more
ip        four numbers with dots                                      each is at most 255
card      digits with single spaces or hyphens                        16 to 19 digits, Luhn sum
phone     ``+`` and digits with spaces, brackets, dots and hyphens    8 to 15 digits
iban      two capitals, two digits, groups of capitals and digits     remainder 1 modulo 97
local     a ten-digit telephone number without a country              a word such as "call" before it
========  ==========================================================  =========================

The first four kinds are always reported when confirmed. The others must reach ``LEAST_SCORE``, which a
telephone number without ``+`` does only by its context.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BONUS = 0.3
_BLOCK = 256
_LOCAL_PART = "[A-Za-z0-9._%+-]"
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once."""
    return F.transform(F.array(value), use)[0]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    def total(digits: Column) -> Column:
        doubled = lambda d: F.when(d > 4, d * 2 - 9).otherwise(d * 2)
        each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(
            i % 2 == 1, doubled(c.try_cast("int"))).otherwise(c.try_cast("int")))
        return F.length(digits).between(16, 19) & (F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0)
    return _let(_digits(match), lambda d: F.when(F.length(d).between(16, 19), total(d)).otherwise(False))


def _mod_97(match: Column) -> Column:
    """The account number with its first four characters moved to the end, letters read as 10 to 35."""
    def remainder(plain: Column) -> Column:
        moved = F.split(F.concat(F.substr(plain, F.lit(5)), F.substr(plain, F.lit(1), F.lit(4))), "")
        step = lambda rest, c: F.when(c.rlike("[0-9]"), rest * 10 + c.try_cast("int")).otherwise(rest * 100 + F.ascii(c) - 55) % 97
        return F.length(plain).between(15, 34) & (F.aggregate(moved, F.lit(0), step) == 1)
    return _let(F.regexp_replace(match, " ", ""), remainder)


def _account_number(match: Column) -> Column:
    """The match up to the last space-separated group with which its sum is right, else all of it. Words in capitals
    and figures after an account number look like more of its groups."""
    def longest(groups: Column) -> Column:
        shorter = F.transform(F.sequence(F.size(groups), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(groups, 1, n), " "))
        return F.coalesce(F.get(F.filter(shorter, _mod_97), F.lit(0)), match)
    return _let(F.split(match, " "), longest)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data. ``hint`` is text that every match contains, ``context`` words that raise
    ``score`` when they stand shortly before the match. ``own`` gives the part of a match that is the datum."""

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: str
    base: bool = True
    hint: str = ""
    own: Callable[[Column], Column] = lambda match: match


# An account number ends where another one may start. Only those of four countries are so long that their
# fifth group could be mistaken for a start.
_GROUP = " ?[A-Z0-9]{4}"
_NO_START = rf"(?! [A-Z]{{2}}[0-9]{{2}}(?:{_GROUP}){{2}} ?[A-Z0-9]{{3}})"
_ACCOUNT = (rf"(?<![A-Za-z0-9])(?:(?:LC|MT|RU|SC)[0-9]{{2}}(?:{_GROUP}){{4}}|[A-Z]{{2}}[0-9]{{2}}(?:{_GROUP}){{2,3}})"
            rf"(?:{_NO_START}{_GROUP}){{0,4}}(?: ?[A-Z0-9]{{1,3}})?(?![A-Za-z0-9])")

# Repetitions are possessive, and a match starts where its run of characters starts, or where the last
# match ended inside it. Neither changes what matches, and both keep very long runs linear.
KINDS = (
    Kind("email", rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda m: F.lit(True), 0.9, "mail|contact|write", hint="@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda m: m.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$"), 0.6, r"\bip\b|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _luhn, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", lambda m: F.length(_digits(m)).between(8, 15), 0.6,
         r"phone|\btel|call|mobile|fax", hint="+"),
    Kind("iban", _ACCOUNT, _mod_97, 0.9, "iban|account|bank", base=False, own=_account_number),
    Kind("local", r"(?<![0-9+(.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])", lambda m: F.lit(True), 0.3,
         r"phone|\btel|call|mobile|fax", base=False),
)
BASE = tuple(k.name for k in KINDS if k.base)


def _tail(text: Column) -> Column:
    return F.right(text, F.lit(CONTEXT_CHARACTERS))


def _before(matches: Column, pieces: Column, use: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """``use(before)``, where ``before(i)`` ends with the ``CONTEXT_CHARACTERS`` characters before match ``i``, earlier matches
    included. A match has two characters or more, which bounds how many of them these can hold."""
    most = CONTEXT_CHARACTERS // 2
    ends = F.zip_with(pieces, matches, lambda piece, m: F.concat(_tail(piece), F.coalesce(_tail(m), F.lit(""))))
    return _let(ends, lambda ends: use(lambda i: F.concat(
        F.array_join(F.slice(ends, F.greatest(i - most, F.lit(0)) + 1, F.least(i, F.lit(most))), ""), F.get(pieces, i))))


def _judged(kind: Kind, match: Column, before: Column) -> Column:
    """The score of a confirmed match, else null. ``before`` is text up to the match, from ``_before``."""
    near = F.lower(_tail(before))
    score = F.when(near.rlike(kind.context), kind.score + CONTEXT_BONUS).otherwise(kind.score)
    accepted = kind.confirm(match) if kind.base else kind.confirm(match) & (score >= LEAST_SCORE)
    return F.when(accepted, F.least(score, F.lit(1.0)))


def _between(text: Column, kind: Kind, none: Column, use: Callable[[Column, Column], Column]) -> Column:
    """``use(matches, pieces around them)`` where the kind's pattern matches, else ``none``."""
    found = _let(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)), lambda matches: F.when(
        F.size(matches) > 0, _let(F.split(text, kind.pattern, -1), lambda pieces: use(matches, pieces))).otherwise(none))
    return F.when(F.contains(text, F.lit(kind.hint)), found).otherwise(none) if kind.hint else found


def _starts(matches: Column, pieces: Column) -> Column:
    """Where each match starts. Lengths are summed over blocks first, so the work per match is bounded."""
    def within(lengths: Column) -> Column:
        add = lambda a, b: a + b
        sums = F.transform(F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _BLOCK)), lambda b: F.aggregate(
            F.slice(lengths, (b * _BLOCK + 1).cast("int"), F.lit(_BLOCK)), F.lit(0), add))
        running = F.aggregate(sums, F.array(F.lit(0)), lambda all_, s: F.array_append(all_, F.element_at(all_, -1) + s))
        return _let(running, lambda before: F.transform(pieces, lambda piece, i: (
            F.get(before, F.floor(i / _BLOCK).cast("int")) + F.length(piece)
            + F.aggregate(F.slice(lengths, (i - i % _BLOCK + 1), i % _BLOCK), F.lit(0), add))))
    return _let(F.zip_with(pieces, matches, lambda p, m: F.length(p) + F.coalesce(F.length(m), F.lit(0))), within)


def personal_data_spans(text: Column) -> Column:
    """All spans of a text as an array of ``(kind, start, end, score)``, by kind and then start. Null and empty
    texts have none."""
    none = F.expr("cast(array() as array<struct<kind:string,start:int,end:int,score:double>>)")

    def spans(kind: Kind) -> Column:
        def use(matches: Column, pieces: Column) -> Column:
            return _let(_starts(matches, pieces), lambda starts: _before(matches, pieces, lambda before: F.filter(
                F.transform(F.transform(matches, kind.own), lambda m, i: F.struct(
                    F.lit(kind.name).alias("kind"), F.get(starts, i).alias("start"),
                    (F.get(starts, i) + F.length(m)).alias("end"), _judged(kind, m, before(i)).alias("score"))),
                lambda s: s["score"].isNotNull())))
        return _between(text, kind, none, use)

    return F.concat(*[F.coalesce(spans(kind), none) for kind in KINDS])


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the counts ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, ``base_sha256``
    (SHA-256 of the spans of these four kinds, written ``kind:start:end`` with commas), ``spans`` (all
    spans, written likewise) and ``scores``, their scores in the same order."""
    found = docs.select(F.col(id_col).cast("long").alias("doc_id"),
                        personal_data_spans(F.coalesce(F.col(text_col), F.lit(""))).alias("found"))
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda name: F.size(F.filter("found", lambda s: s["kind"] == name)).cast("long").alias(f"n_{name}")
    return found.select("doc_id", *map(count, BASE),
                        F.sha2(written(F.filter("found", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
                        written(F.col("found")).alias("spans"), F.col("found.score").alias("scores"))


def redact_personal_data(docs: DataFrame, *, text_col: str = "text") -> DataFrame:
    """``docs`` with every accepted span of ``text_col`` replaced by its kind in brackets, such as ``[EMAIL]``. Kinds are
    replaced in turn, so a span inside another disappears with it. Null stays null."""
    for kind in KINDS:
        def use(matches: Column, pieces: Column, kind: Kind = kind) -> Column:
            def replaced(m: Column, before: Column) -> Column:
                return _let(kind.own(m), lambda own: F.when(_judged(kind, own, before).isNotNull(), F.concat(
                    F.lit(f"[{kind.name.upper()}]"), F.substr(m, F.length(own) + 1))).otherwise(m))
            changed = lambda before: F.transform(matches, lambda m, i: F.concat(F.get(pieces, i), replaced(m, before(i))))
            return F.concat(_before(matches, pieces, lambda before: F.array_join(changed(before), "")), F.element_at(pieces, -1))
        docs = docs.withColumn(text_col, _between(F.col(text_col), kind, F.col(text_col), use))
    return docs
