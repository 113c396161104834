"""Snowball stems of French and German words, as column expressions over a table of distinct words.

A stemmer looks at endings, and cuts one only where it lies behind a border: R1 starts after the first
consonant that follows a vowel, R2 is the same within R1, and French verbs have a border of their own, RV. Each step
below finds the longest ending of its list and then applies that ending's rule. Vowels that act as consonants are
written in capitals meanwhile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stimmung.session import cut_lineage

FRENCH_VOWELS = "aeiouyâàëéêèïîôûù"
GERMAN_VOWELS = "aeiouyäöü"

# French endings of verbs in -ir, and of all others by what their removal takes along.
FRENCH_I_VERBS = ("îmes ît îtes i ie ies ir ira irai iraIent irais irait iras irent irez iriez irions irons iront is "
                  "issaIent issais issait issant issante issantes issants isse issent isses issez issiez issions issons it")
FRENCH_E_VERBS = "é ée ées és èrent er era erai eraIent erais erait eras erez eriez erions erons eront ez iez"
FRENCH_A_VERBS = "âmes ât âtes a ai aIent ais ait ant ante antes ants as asse assent asses assiez assions"


def snowball_stems(words: DataFrame) -> DataFrame:
    """``words (lang, word, ...)`` with the ``stem`` of each word; its other columns stay. Words are expected in lower
    case. Languages other than ``fr`` and ``de`` keep their words; a null word has a null stem.

    The result is stored, as Spark would otherwise copy all steps into each filter that is put on the stems."""
    kept = [F.col(f"given.`{c}`") for c in words.columns]
    given = words.select(F.struct(*[F.col(f"`{c}`") for c in words.columns]).alias("given"), F.col("word").alias("w"), "lang")
    others = given.where(~F.coalesce(F.col("lang").isin("fr", "de"), F.lit(False)))
    parts = [french_stems(given.where("lang = 'fr'")), german_stems(given.where("lang = 'de'")), others]
    both = [part.select(*kept, F.col("w").alias("stem")) for part in parts]
    return cut_lineage(both[0].unionByName(both[1]).unionByName(both[2]))


def _has(word: Column, endings: str) -> Column:
    return word.rlike(f"(?:{endings})$")


def _without(word: Column, count: int | Column) -> Column:
    return F.substr(word, F.lit(1), F.length(word) - count)


def _swap(word: Column, endings: str, border: str | Column, new: str = "") -> Column:
    """``word`` with one of ``endings`` replaced, where it has one that lies behind ``border``."""
    behind = F.length(F.regexp_replace(word, f"(?:{endings})$", "")) >= (F.col(border) if isinstance(border, str) else border)
    return F.when(_has(word, endings) & behind, F.regexp_replace(word, f"(?:{endings})$", new)).otherwise(word)


def _any(endings: str) -> str:
    return endings.replace(" ", "|")


def _capitals(word: Column, rule) -> Column:
    """Walk through the letters; ``rule(letter, before, after, next_after)`` tells which become capitals, where ``before`` is the
    letter before as already rewritten."""
    def letter(at: Column, offset: int) -> Column:
        return F.substr(word, at + offset, F.lit(1))

    def step(made: Column, at: Column) -> Column:
        here = letter(at, 0)
        capital = rule(here, F.right(made, F.lit(1)), letter(at, 1), letter(at, 2))
        return F.concat(made, F.when(capital, F.upper(here)).otherwise(here))

    walked = F.aggregate(F.sequence(F.lit(1), F.length(word)), F.lit(""), step)
    return F.when(F.length(word) > 0, walked).otherwise(word)


def _border(word: Column, vowels: str) -> Column:
    """How many letters lie before the part that follows the first consonant after a vowel; all if there is none."""
    head = F.length(F.regexp_extract(word, f"^.*?[{vowels}][^{vowels}]", 0))
    return F.when(head > 0, head).otherwise(F.length(word))


def _with_borders(words: DataFrame, vowels: str) -> DataFrame:
    word = F.col("w")
    first = words.withColumn("r1", _border(word, vowels))
    return first.withColumn("r2", F.col("r1") + _border(F.substr(word, F.col("r1") + 1), vowels))


def french_stems(words: DataFrame) -> DataFrame:
    """``words`` with column ``w`` stemmed as French."""
    word, vowels = F.col("w"), FRENCH_VOWELS
    vowel = f"[{vowels}]"

    def acts_as_consonant(c, before, after, next_after):
        kept_by_next = (after.isin("u", "i") & next_after.rlike(vowel)) | (after == "y")
        return ((c.isin("u", "i") & before.rlike(vowel) & after.rlike(vowel)) | ((c == "u") & (before == "q"))
                | ((c == "y") & (before.rlike(vowel) | (after.rlike(vowel) & ~kept_by_next))))

    words = _with_borders(words.withColumn("w", _capitals(word, acts_as_consonant)), vowels)
    past_vowel = F.length(F.regexp_extract(word, f"^.[^{vowels}]*{vowel}", 0))
    rv = (F.when(word.rlike(f"^{vowel}{vowel}.") | word.rlike("^(?:par|col|tap)"), 3)
          .when(past_vowel > 0, past_vowel).otherwise(F.length(word)))
    words = words.withColumns({"rv": rv, "start": word})

    rules = _french_noun_rules(vowel)
    longest = F.regexp_extract(word, f"(?:{'|'.join(endings for endings, _, _ in rules)})$", 0)
    words = words.withColumn("ending", longest).withColumn("base", _without(word, F.length("ending")))
    changed, moved_on = F.when(F.lit(False), F.lit("")), F.lit(False)
    for endings, result, stops in rules:
        hit = F.col("ending").rlike(f"^(?:{endings})$")
        changed = changed.when(hit, result)
        if not stops:
            moved_on = moved_on | hit
    words = words.withColumns({"noun": changed, "moved_on": moved_on})
    # Adverbs in -ment lose it and are then looked at as verbs.
    words = words.select("*", F.coalesce("noun", "w").alias("n")).drop("w").withColumnRenamed("n", "w")
    words = words.withColumn("settled", F.col("noun").isNotNull() & ~F.col("moved_on"))

    verb = F.substr(word, F.col("rv") + 1)
    words = words.withColumns({
        "i_verb": F.regexp_extract(verb, f"(?:{_any(FRENCH_I_VERBS)})$", 0),
        "verb": F.regexp_extract(verb, f"(?:ions|{_any(FRENCH_E_VERBS)}|{_any(FRENCH_A_VERBS)})$", 0)})
    i_base, base = (_without(word, F.length(c)) for c in ("i_verb", "verb"))
    i_verb = (F.col("i_verb") != "") & (F.length(i_base) > F.col("rv")) & i_base.rlike(f"[^{vowels}]$")
    ions = F.col("verb") == "ions"
    with_e = F.col("verb").rlike(f"^(?:{_any(FRENCH_A_VERBS)})$")
    words = words.withColumn("conjugated", F.when(F.col("settled"), word).when(i_verb, i_base)
                             .when(ions & (F.length(base) >= F.col("r2")), base)
                             .when(with_e, _swap(base, "e", "rv")).when((F.col("verb") != "") & ~ions, base))

    # A word that changed only has its last letter put right; the others lose a plural s and what else is left.
    tidy = F.regexp_replace(F.regexp_replace("conjugated", "Y$", "i"), "ç$", "c")
    words = words.withColumn("singular", F.regexp_replace(word, "(?<=[^aiouès])s$", ""))
    single = F.col("singular")
    tail = F.substr(single, F.col("rv") + 1)
    rest = (F.when(_has(tail, "ion"), F.when(_has(tail, "[st]ion"), _swap(single, "ion", "r2")).otherwise(single))
            .when(_has(tail, "[iI]er|[iI]ère"), F.regexp_replace(single, "(?:[iI]er|[iI]ère)$", "i"))
            .when(_has(tail, "e"), _without(single, 1)).when(_has(tail, "guë"), _without(single, 1)).otherwise(single))
    words = words.withColumn("w", F.coalesce(tidy, rest))
    words = words.withColumn("w", F.regexp_replace(word, "(?<=en|on|et|el|eil)(?:(?<=n)n|(?<=t)t|(?<=l)l)$", ""))
    words = words.withColumn("w", F.regexp_replace(word, f"[éè](?=[^{vowels}]+$)", "e"))
    return words.withColumn("w", F.translate("w", "IUY", "iuy"))


def _french_noun_rules(vowel: str) -> list[tuple[str, Column, bool]]:
    """Endings of nouns, adjectives and adverbs: what the word becomes (null: the rule does not apply), given its part ``base``
    before the ending, and whether that settles it."""
    base = F.col("base")
    size = F.length(base)

    def behind(border: str, result: Column) -> Column:
        return F.when(size >= F.col(border), result)

    def ic(word: Column) -> Column:
        return F.when(_has(word, "ic"), F.when(F.length(word) - 2 >= F.col("r2"), _without(word, 2))
                      .otherwise(F.concat(_without(word, 2), F.lit("iqU")))).otherwise(word)

    def or_eux(word: Column, cut: Column) -> Column:
        return F.when(F.length(cut) >= F.col("r2"), cut).when(F.length(cut) >= F.col("r1"), F.concat(cut, F.lit("eux"))).otherwise(word)

    without_iv = _swap(base, "iv", "r2")
    after_ement = (F.when(_has(base, "iv"), F.when(size - 2 >= F.col("r2"), _swap(without_iv, "at", "r2")).otherwise(base))
                   .when(_has(base, "eus"), or_eux(base, _without(base, 3)))
                   .when(_has(base, "abl|iqU"), _swap(base, "abl|iqU", "r2"))
                   .otherwise(_swap(base, "[iI]èr", "rv", "i")))
    abil = F.when(size - 4 >= F.col("r2"), _without(base, 4)).otherwise(F.concat(_without(base, 4), F.lit("abl")))
    after_ite = F.when(_has(base, "abil"), abil).when(_has(base, "ic"), ic(base)).otherwise(_swap(base, "iv", "r2"))
    has_at = _has(base, "at") & (size - 2 >= F.col("r2"))
    euse = F.when(size >= F.col("r2"), base).when(size >= F.col("r1"), F.concat(base, F.lit("eux")))
    return [
        ("issements?", F.when((size >= F.col("r1")) & ~_has(base, vowel) & (size > 0), base), True),
        ("ements?", behind("rv", after_ement), True),
        ("amment", behind("rv", F.concat(base, F.lit("ant"))), False),
        ("emment", behind("rv", F.concat(base, F.lit("ent"))), False),
        ("ments?", F.when(_has(base, vowel) & (size > F.col("rv")), base), False),
        ("(?:ance|iqUe|isme|able|iste)s?|eux", behind("r2", base), True),
        ("(?:atrice|ateur|ation)s?", behind("r2", ic(base)), True),
        ("logies?", behind("r2", F.concat(base, F.lit("log"))), True),
        ("u[st]ions?", behind("r2", F.concat(base, F.lit("u"))), True),
        ("ences?", behind("r2", F.concat(base, F.lit("ent"))), True),
        ("ités?", behind("r2", after_ite), True),
        ("ifs?|ives?", behind("r2", F.when(has_at, ic(_without(base, 2))).otherwise(base)), True),
        ("eaux", F.concat(base, F.lit("eau")), True),
        ("aux", behind("r1", F.concat(base, F.lit("al"))), True),
        ("euses?", euse, True),
    ]


def german_stems(words: DataFrame) -> DataFrame:
    """``words`` with column ``w`` stemmed as German."""
    word, vowels = F.col("w"), GERMAN_VOWELS
    vowel = f"[{vowels}]"
    words = words.withColumn("w", F.replace(word, F.lit("ß"), F.lit("ss")))
    words = words.withColumn("w", _capitals(word, lambda c, before, after, _: (
        c.isin("u", "y") & before.rlike(vowel) & after.rlike(vowel))))
    words = _with_borders(words, vowels)
    # R1 leaves three letters at least.
    words = words.withColumn("r1", F.greatest(F.col("r1"), F.least(F.lit(3), F.length(word))))

    first = F.regexp_extract(word, "(?:em|ern|er|e|en|es|s)$", 0)
    base = _without(word, F.length("ending"))
    inside = F.length(base) >= F.col("r1")
    words = words.withColumn("ending", first)
    words = words.withColumn("w", F.when(~inside | (F.col("ending") == ""), word)
                             .when(F.col("ending") == "s", F.regexp_replace(word, "(?<=[bdfghklmnrt])s$", ""))
                             .when(F.col("ending").isin("e", "en", "es"), F.regexp_replace(base, "(?<=nis)s$", "")).otherwise(base))
    words = words.withColumn("ending", F.regexp_extract(word, "(?:en|er|est|st)$", 0))
    words = words.withColumn("w", F.when(~inside | (F.col("ending") == ""), word)
                             .when(F.col("ending") == "st", F.regexp_replace(word, "(?<=...[bdfghklmnt])st$", "")).otherwise(base))
    words = words.withColumn("ending", F.regexp_extract(word, "(?:end|ung|ig|ik|isch|lich|heit|keit)$", 0))
    words = words.withColumn("base", base)
    b, ending = F.col("base"), F.col("ending")
    without_ig = F.when(_has(b, "(?<!e)ig"), _swap(b, "ig", "r2")).otherwise(b)
    words = words.withColumn("w", F.when((ending == "") | (F.length(b) < F.col("r2")), word)
                             .when(ending.isin("end", "ung"), without_ig)
                             .when(ending.isin("ig", "ik", "isch"), F.when(_has(b, "e"), word).otherwise(b))
                             .when(ending == "keit", _swap(b, "lich|ig", "r2")).otherwise(_swap(b, "er|en", "r1")))
    return words.withColumn("w", F.translate("w", "UYäöü", "uyaou"))
