"""Text cleaning and tokenising, as native Spark column expressions.

The cleaner deletes links, retweet markers, handles, punctuation, digits and
hashtags in a fixed order, so that the scorer sees only words, capitals, '!'
and emoji. Every step is one ``regexp_replace`` (or ``btrim``), so the whole
cleaner stays inside the JVM and inside whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from pulsewire.functions.lookup import WordSet

# White space as the cleaner understands it: the characters Python's str
# methods treat as space (ASCII controls 0x09-0x0D and 0x1C-0x20, NEL, NBSP and
# the Unicode space separators). Java's \s and \S know only ASCII, so the set
# is spelled out.
WS = r"\t-\r\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"

# Deletion patterns, one per cleaning step, in the order they run.
URL_PATTERN = rf"http[^{WS}]+"
SHORT_LINK_PATTERN = rf"bit[^\n]ly/[^{WS}]+"
LINK_MARKER_CHARS = "[link]"
LINK_MARKER = "[link]"
RETWEET_PATTERN = rf"RT[{WS}]@[A-Za-z][A-Za-z0-9_-]+"
MENTION_PATTERN = r"@[A-Za-z][A-Za-z0-9_-]+"
# ASCII punctuation except '!', '#' and backslash, plus the bullet and 'â'.
PUNCTUATION_PATTERN = r"[\x{22}\x{24}-\x{2f}\x{3a}-\x{40}\x{5b}\x{5d}-\x{60}\x{7b}-\x{7e}\x{2022}\x{e2}]+"
DIGIT_PATTERN = r"[0-9]+"
HASHTAG_PATTERN = r"#[A-Za-z][A-Za-z0-9_-]+"

# A word token for term counting: starts with a letter, digit or underscore
# and goes on with those or apostrophes.
TERM_TOKEN_PATTERN = r"[\p{L}\p{N}_][\p{L}\p{N}_']*"
# Characters that bound a whole word in keyword matching.
WORD_CHAR_CLASS = r"[\p{L}\p{N}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_urls(text: Column | str) -> Column:
    """Delete 'http' and the run of non-space characters after it."""
    return F.regexp_replace(_col(text), URL_PATTERN, "")


def strip_short_links(text: Column | str) -> Column:
    """Delete short links 'bit?ly/...' (any one character but a line feed between)."""
    return F.regexp_replace(_col(text), SHORT_LINK_PATTERN, "")


def trim_link_marker(text: Column | str) -> Column:
    """Trim the characters '[', 'l', 'i', 'n', 'k', ']' from both ends.

    This is a character-set trim, not a substring removal: 'kill' becomes ''.
    """
    return F.btrim(_col(text), F.lit(LINK_MARKER_CHARS))


def remove_link_marker(text: Column | str) -> Column:
    """Delete every literal '[link]' marker, leaving real letters alone."""
    return F.replace(_col(text), F.lit(LINK_MARKER), F.lit(""))


def strip_retweets(text: Column | str) -> Column:
    """Delete 'RT', one white-space character and a handle, wherever they occur."""
    return F.regexp_replace(_col(text), RETWEET_PATTERN, "")


def strip_mentions(text: Column | str) -> Column:
    """Delete @handles of two or more characters that start with an ASCII letter."""
    return F.regexp_replace(_col(text), MENTION_PATTERN, "")


def strip_punctuation(text: Column | str) -> Column:
    """Delete ASCII punctuation but '!', '#' and backslash, plus '•' and 'â'."""
    return F.regexp_replace(_col(text), PUNCTUATION_PATTERN, "")


def strip_digits(text: Column | str) -> Column:
    """Delete ASCII digits."""
    return F.regexp_replace(_col(text), DIGIT_PATTERN, "")


def strip_hashtags(text: Column | str) -> Column:
    """Delete hashtags, word included, that start with an ASCII letter."""
    return F.regexp_replace(_col(text), HASHTAG_PATTERN, "")


def clean_text(text: Column | str, marker_only: bool = False) -> Column:
    """The full cleaner: null becomes 'None', then the eight steps in order.

    With ``marker_only`` the third step deletes the literal '[link]' marker
    instead of trimming its characters from both ends.
    """
    out = F.coalesce(_col(text), F.lit("None"))
    out = strip_urls(out)
    out = strip_short_links(out)
    out = remove_link_marker(out) if marker_only else trim_link_marker(out)
    out = strip_retweets(out)
    out = strip_mentions(out)
    out = strip_punctuation(out)
    out = strip_digits(out)
    return strip_hashtags(out)


def term_tokens(text: Column | str) -> Column:
    """Word tokens for counting, in text order, keeping case.

    A trailing possessive 's (any case) is dropped and tokens made only of
    digits are removed. Null text gives an empty array.
    """
    raw = F.regexp_extract_all(F.coalesce(_col(text), F.lit("")), F.lit(TERM_TOKEN_PATTERN), 0)
    stripped = F.transform(raw, lambda t: F.regexp_replace(t, "'[sS]$", ""))
    return F.filter(stripped, lambda t: ~t.rlike(r"^\p{Nd}*$"))


def drop_stop_words(tokens: Column, stop_words: Iterable[str] | WordSet) -> Column:
    """Remove tokens whose lower-case form is a stop word.

    The words are looked up in a literal hash set, so the cost per token does
    not grow with the length of the stop list.
    """
    stop = stop_words if isinstance(stop_words, WordSet) else WordSet(stop_words)
    if not len(stop):
        return tokens
    return F.filter(tokens, lambda t: ~stop.contains(F.lower(t)))


def whole_word_pattern(terms: Iterable[str]) -> str:
    """A case-insensitive pattern that finds any of ``terms`` as a whole word.

    A whole word is bounded on each side by the start or end of the text or by
    a character that is not a Unicode letter, digit or underscore.
    """
    alternatives = "|".join(_quote(t) for t in sorted(set(terms)))
    return rf"(?iu)(?<!{WORD_CHAR_CLASS})(?:{alternatives})(?!{WORD_CHAR_CLASS})"


def _quote(term: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() and ch != "_" else ch for ch in term)


# SQL stating the results (DuckDB, RE2 patterns) over the decoded messages: the same
# patterns, deleted with the 'g' flag.

def _duck(pattern: str) -> str:
    return pattern.replace("'", "''")


def text_step_sql(decoded_sql: str, step: str) -> str:
    """SQL of one cleaning step over the text of decoded messages."""
    expr = {
        "strip_urls": f"regexp_replace(text, '{_duck(URL_PATTERN)}', '', 'g')",
        "strip_short_links": f"regexp_replace(text, '{_duck(SHORT_LINK_PATTERN)}', '', 'g')",
        "trim_link_marker": "trim(text, '[link]')",
        "strip_retweets": f"regexp_replace(text, '{_duck(RETWEET_PATTERN)}', '', 'g')",
        "strip_mentions": f"regexp_replace(text, '{_duck(MENTION_PATTERN)}', '', 'g')",
        "strip_punctuation": f"regexp_replace(text, '{_duck(PUNCTUATION_PATTERN)}', '', 'g')",
        "strip_digits": f"regexp_replace(text, '{_duck(DIGIT_PATTERN)}', '', 'g')",
        "strip_hashtags": f"regexp_replace(text, '{_duck(HASHTAG_PATTERN)}', '', 'g')",
    }[step]
    return f'SELECT partition, "offset", {expr} AS text FROM ({decoded_sql})'


def clean_text_sql(decoded_sql: str, marker_only: bool = False) -> str:
    """SQL of the full cleaner over the text of decoded messages."""
    return f'SELECT partition, "offset", {clean_text_expr_sql("text", marker_only)} AS processed_text FROM ({decoded_sql})'


def clean_text_expr_sql(text: str, marker_only: bool = False) -> str:
    """SQL expression of the full cleaner applied to column ``text``."""
    e = f"coalesce({text}, 'None')"
    e = f"regexp_replace({e}, '{_duck(URL_PATTERN)}', '', 'g')"
    e = f"regexp_replace({e}, '{_duck(SHORT_LINK_PATTERN)}', '', 'g')"
    e = f"replace({e}, '[link]', '')" if marker_only else f"trim({e}, '[link]')"
    for pattern in (RETWEET_PATTERN, MENTION_PATTERN, PUNCTUATION_PATTERN, DIGIT_PATTERN, HASHTAG_PATTERN):
        e = f"regexp_replace({e}, '{_duck(pattern)}', '', 'g')"
    return e


def term_tokens_sql(text_expr: str) -> str:
    """SQL list of counting tokens of a text expression (stop words not removed)."""
    raw = f"regexp_extract_all(coalesce({text_expr}, ''), '{_duck(TERM_TOKEN_PATTERN)}')"
    stripped = f"list_transform({raw}, lambda t: regexp_replace(t, '''[sS]$', ''))"
    return f"list_filter({stripped}, lambda t: NOT regexp_full_match(t, '\\p{{Nd}}*'))"
