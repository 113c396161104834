"""Text patterns for post cleaning and features, as Column expressions.

Two tokenisations are used on purpose:

* *cleaning tokens* split the post on white space after removing ``@handles``; stop words,
  one-character tokens and URLs with a path are dropped from them;
* *terms* are the feature words: every maximal run of two or more Unicode letters, digits or
  underscores of the lower-cased text, so emoticons such as ``:)`` vanish.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An @handle: '@' followed by letters, digits or underscores.
HANDLE_PATTERN = r"@[\p{L}\p{N}_]+"
# A URL with a path, query or fragment. URLs without one (http://example.org) survive.
URL_WITH_PATH_PATTERN = r"^(http[s]?://)?\S+\.\S\S+[/?#]\S+$"
# A feature term: a maximal run of two or more letters, digits or underscores.
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Emoticons: eyes, perhaps a nose, and a mouth, or the other way round, with no word character beside
# them, so "do:" and "8:30" are none.
EMOTICON_PATTERN = r"(?<!\w)(?:[:;=][-'*o]?[)(\]\[DPp/|\\]|[)(\]\[][-'*o]?[:;=]|<3)(?!\w)"

# Tweet-style tokens, tried in this order: URL, e-mail address, emoticon, hashtag, handle, number
# (prices, times, dates), word (with inner apostrophes or hyphens), dots, any other visible character.
TWEET_TOKEN_PATTERN = "|".join([
    r"https?://\S+",
    r"www\.\S+",
    r"[\w.+-]+@[\w-]+\.[\w-]+(?:\.[\w-]+)*",
    EMOTICON_PATTERN,
    r"#\w+",
    r"@\w+",
    r"(?:(?<!\w)[+-])?\d+(?:[.,:/]\d+)*(?!\w)",
    r"\w+(?:['-]\w+)*",
    r"\.{2,}",
    r"\S",
])

# Common HTML entities found in harvested text, replaced before tokenising.
HTML_ENTITIES = {"&amp;": "&", "&lt;": "<", "&gt;": ">", "&quot;": '"', "&#39;": "'"}


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def remove_handles(text: str | Column) -> Column:
    return F.regexp_replace(_col(text), HANDLE_PATTERN, "")


def whitespace_tokens(text: str | Column) -> Column:
    """Split on runs of Unicode white space, dropping empty pieces; null text gives ``[]``."""
    parts = F.split(_col(text), r"(?U)\s+")
    return F.coalesce(F.filter(parts, lambda t: t != ""), F.array().cast("array<string>"))


def unescape_html(text: str | Column) -> Column:
    c = _col(text)
    for entity, char in HTML_ENTITIES.items():
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def tweet_tokens(text: str | Column) -> Column:
    """Tweet tokenizer: handles removed, HTML entities decoded, URLs, e-mail addresses, hashtags, numbers and
    emoticons whole.

    A handle is removed as a token, so an ``@`` inside a URL or an address stays. Case is kept. Null text
    gives an empty array.
    """
    toks = F.regexp_extract_all(unescape_html(text), F.lit(f"(?U)(?:{TWEET_TOKEN_PATTERN})"), F.lit(0))
    toks = F.filter(toks, lambda t: ~t.rlike(r"(?U)^@\w+$"))
    return F.coalesce(toks, F.array().cast("array<string>"))


def terms(text: str | Column) -> Column:
    """Feature terms of a text, in order, repeats kept. Null text gives an empty array."""
    toks = F.regexp_extract_all(F.lower(_col(text)), F.lit(TERM_PATTERN), 0)
    return F.coalesce(toks, F.array().cast("array<string>"))


def ngrams(term_array: str | Column, n: int) -> Column:
    """All runs of ``n`` consecutive terms joined by one space; fewer than ``n`` terms give ``[]``."""
    t = _col(term_array)
    count = F.size(t) - n + 1
    starts = F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.array_join(F.slice(t, i, n), " "))


def bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def counted(values: str | Column, item: str = "term", times: str = "tf") -> Column:
    """The distinct values of an array and how often each occurs, ``array<struct<item, times>>``, in value
    order. After one sort the work is linear, so long texts are no problem. An empty array gives ``[]``."""
    def runs(s: Column) -> Column:
        n = F.size(s)
        places = F.when(n > 0, F.sequence(F.lit(0), n - 1)).otherwise(F.array().cast("array<int>"))
        starts = F.filter(places, lambda i: (i == 0) | (F.get(s, i) != F.get(s, i - 1)))
        return bound(starts, lambda at: F.transform(at, lambda i, k: F.struct(
            F.get(s, i).alias(item), (F.coalesce(F.get(at, k + 1), n) - i).alias(times))))
    return bound(F.sort_array(_col(values)), runs)


def is_url_with_path(token: Column) -> Column:
    return token.rlike(URL_WITH_PATH_PATTERN)
