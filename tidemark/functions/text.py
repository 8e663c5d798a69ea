"""Text expressions: ASCII cleaning, sentence and token splitting, word extraction."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sentence: a run that starts with a character other than . ! ? or white space, continues
# up to the next . ! or ?, and takes all the end marks that follow. Dots inside URLs and
# abbreviations also end a sentence.
SENTENCE_PATTERN = r"[^.!?\s][^.!?]*[.!?]*"

# A token: a run of ASCII letters, digits and apostrophes, or one other non-space character.
TOKEN_PATTERN = r"[A-Za-z0-9']+|[^A-Za-z0-9'\s]"

# A word for frequency counts: a run of ASCII letters, digits and apostrophes.
WORD_PATTERN = r"[A-Za-z0-9']+"

# A word for term tracking: a maximal run of letters, digits, underscores and apostrophes.
TRACKING_WORD_PATTERN = r"[\p{L}\p{Nd}_']+"


def strip_non_ascii(text: Column) -> Column:
    """Delete every code point of 128 and above; a surrogate pair goes as one code point."""
    return F.regexp_replace(text, r"[^\x00-\x7F]", "")


def sentences(text: Column) -> Column:
    """The successive sentences of a text, as an array; null text gives null."""
    return F.regexp_extract_all(text, F.lit(SENTENCE_PATTERN), 0)


def tokens(text: Column) -> Column:
    """The tokens of a text: word runs and single other non-space characters."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def split_on_spaces(text: Column) -> Column:
    """Split at every single space, keeping empty tokens; empty text gives one empty token."""
    return F.split(text, " ", -1)


def lower_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and apostrophes."""
    return F.regexp_extract_all(F.lower(text), F.lit(WORD_PATTERN), 0)


def tracking_words(text: Column) -> Column:
    """Lower-cased maximal runs of letters, digits, underscores and apostrophes."""
    return F.regexp_extract_all(F.lower(text), F.lit(TRACKING_WORD_PATTERN), 0)


# Characters that make up word tokens; a lexicon word matches only a whole token of them.
_WORD_CHARS = "A-Za-z0-9'"


def _trie_alternation(words: list[str]) -> str:
    """A regular expression matching exactly the given words, factored by common prefixes so
    that matching costs about one step per character instead of one per word."""
    trie: dict = {}
    for w in words:
        node = trie
        for ch in w:
            node = node.setdefault(ch, {})
        node[""] = {}

    def emit(node: dict) -> str:
        ends = "" in node
        branches = [_escape(ch) + emit(child) for ch, child in sorted(node.items()) if ch]
        if not branches:
            return ""
        body = branches[0] if len(branches) == 1 else "(?:" + "|".join(branches) + ")"
        if ends:
            return "(?:" + body + ")?"
        return body

    return emit(trie)


def _escape(ch: str) -> str:
    return ch if ch.isalnum() else "\\" + ch


def lexicon_token_pattern(words: list[str]) -> str:
    """A pattern whose matches in a lower-cased ASCII text are exactly the tokens (as split by
    TOKEN_PATTERN, lower-cased) that are in ``words``.

    Words made of letters, digits and apostrophes match whole word tokens; a single other
    non-space character matches itself as a token; any other word can never be a token and
    is left out. Returns a pattern that matches nothing when no word can match.
    """
    word_like = sorted({w for w in words if re.fullmatch(r"[a-z0-9']+", w)})
    symbols = sorted({w for w in words if len(w) == 1 and not re.fullmatch(r"[A-Za-z0-9'\s]", w)})
    parts = []
    if word_like:
        parts.append(f"(?<![{_WORD_CHARS}])" + _trie_alternation(word_like) + f"(?![{_WORD_CHARS}])")
    if symbols:
        parts.append("[" + "".join("\\" + s for s in symbols) + "]")
    return "|".join(parts) if parts else "(?!)"


def lexicon_tokens(lower_text: Column, pattern: str) -> Column:
    """The lexicon tokens found by ``pattern`` in a lower-cased text, in order."""
    return F.regexp_extract_all(lower_text, F.lit(pattern), 0)
