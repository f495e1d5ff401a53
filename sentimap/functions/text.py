"""Comment text cleaning, tokenising and n-grams as native Spark column expressions.

Every function maps a ``Column`` to a ``Column`` so a whole corpus is cleaned inside the JVM:
no Python worker ever sees a comment body.  The rules, in the order they run:

1. lower-case the text (Unicode);
2. delete each ``http://`` or ``https://`` together with the rest of its line and any run of
   carriage returns and line feeds that follows; nothing replaces it, so the text on either
   side can fuse;
3. turn every line feed and tab into a space;
4. delete a run of punctuation that follows a space (or the start of the text) and directly
   precedes a word character, so ``wait ...what`` becomes ``wait what`` and ``-5`` becomes ``5``;
5. scan left to right for tokens: a clause mark, or a run of word characters optionally followed
   by exactly one punctuation character and a second run (``can't``, ``hello,world``,
   ``mother-in`` + ``law``); everything else is skipped;
6. unigrams are the tokens other than clause marks and a lone ``_``;
7. bigrams and trigrams join runs of 2 or 3 adjacent tokens with ``_`` and leave out every run
   that holds a clause mark or a lone ``_``.

*Word characters* are Unicode letters and numbers and ``_``.  *Punctuation* is the ASCII
punctuation set without the backslash.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation without the backslash, as Java regex class content:
# ! " # $ % & ' ( ) * + , - . / : ; < = > ? @ [ ] ^ _ ` { | } ~
PUNCTUATION_CLASS = r"""!"#$%&'()*+,\-./:;<=>?@\[\]^_`{|}~"""

# Unicode letters, Unicode numbers (superscripts and fractions included) and the underscore.
WORD_CLASS = r"\p{L}\p{N}_"

# The six clause marks that are tokens of their own and stop n-grams.
CLAUSE_MARKS = [",", ".", "!", "?", ":", ";"]

# Tokens that never become unigrams and never sit inside an n-gram.
GRAM_BREAKERS = CLAUSE_MARKS + ["_"]

URL_TO_LINE_END = r"https?://[^\n]*[\r\n]*"
WORD_OPENING_PUNCTUATION = rf"(^| )[{PUNCTUATION_CLASS}]+(?=[{WORD_CLASS}])"
# A run of word characters never gives any back: what follows it decides alone whether it is extended.
TOKEN = rf"[{WORD_CLASS}]++(?:[{PUNCTUATION_CLASS}][{WORD_CLASS}]++)?|[,.!?:;]"
# A token and, outside the group, the word-opening punctuation that cleaning deletes before it.
TOKEN_AFTER_OPENING = rf"(?:(?<![^ ])[{PUNCTUATION_CLASS}]+(?=[{WORD_CLASS}]))?({TOKEN})"


def fold_case(text: Column) -> Column:
    """Lower-case the text."""
    return F.lower(text)


def strip_urls(text: Column) -> Column:
    """Delete every URL with the rest of its line and the line breaks after it."""
    return F.regexp_replace(text, URL_TO_LINE_END, "")


def flatten_whitespace(text: Column) -> Column:
    """Turn each line feed and tab into a space; carriage returns stay."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" "))


def strip_leading_punct(text: Column) -> Column:
    """Delete punctuation runs that open a word (after a space or at the start of the text)."""
    return F.regexp_replace(text, WORD_OPENING_PUNCTUATION, "$1")


def clean_text(text: Column) -> Column:
    """All four cleaning steps in order; NULL stays NULL."""
    return strip_leading_punct(flatten_whitespace(strip_urls(fold_case(text))))


def tokenize(cleaned: Column) -> Column:
    """Tokens of already cleaned text in text order; NULL text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(cleaned, F.lit(TOKEN), 0),
        F.array().cast("array<string>"),
    )


def text_tokens(text: Column) -> Column:
    """``tokenize(clean_text(text))`` in one search, which skips the word-opening punctuation."""
    flat = flatten_whitespace(strip_urls(fold_case(text)))
    return F.coalesce(
        F.regexp_extract_all(flat, F.lit(TOKEN_AFTER_OPENING), 1),
        F.array().cast("array<string>"),
    )


def _is_gram_part(token: Column) -> Column:
    # Every breaker is one byte long, so longer tokens need no comparison.
    return (F.octet_length(token) > 1) | ~token.isin(GRAM_BREAKERS)


def parsed_text(tokens: Column) -> Column:
    """All tokens joined by single spaces ('' when there are none)."""
    return F.array_join(tokens, " ")


def unigrams(tokens: Column) -> Column:
    """Tokens without clause marks and lone underscores, repeats kept."""
    return F.filter(tokens, _is_gram_part)


def unigrams_of(marked: Column) -> Column:
    """Unigrams from the output of :func:`breakers_as_null`."""
    return F.array_compact(marked)


def breakers_as_null(tokens: Column) -> Column:
    """Tokens with every clause mark and lone ``_`` replaced by NULL."""
    return F.transform(tokens, lambda t: F.when(_is_gram_part(t), t))


def _joined(left: Column, right: Column) -> Column:
    # concat is NULL as soon as one side is NULL, so a run touching a breaker vanishes later.
    return F.zip_with(left, right, lambda x, y: F.concat(x, F.lit("_"), y))


def _shifted(arr: Column, start: int, n: Column, drop: int) -> Column:
    return F.slice(arr, start, F.greatest(n - drop, F.lit(0)))


def pairs_with_nulls(marked: Column) -> Column:
    """Every adjacent pair of ``marked`` tokens joined by ``_``; NULL where a breaker touches.

    ``marked`` is the output of :func:`breakers_as_null`.
    """
    n = F.size(marked)
    return _joined(_shifted(marked, 1, n, 1), _shifted(marked, 2, n, 1))


def bigrams_of(pairs: Column) -> Column:
    """Bigrams from the output of :func:`pairs_with_nulls`."""
    return F.array_compact(pairs)


def trigrams_of(marked: Column, pairs: Column) -> Column:
    """Trigrams from the outputs of :func:`breakers_as_null` and :func:`pairs_with_nulls`."""
    n = F.size(marked)
    return F.array_compact(_joined(_shifted(pairs, 1, n, 2), _shifted(marked, 3, n, 2)))


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs joined by ``_``, never spanning a clause mark or lone ``_``."""
    return bigrams_of(pairs_with_nulls(breakers_as_null(tokens)))


def trigrams(tokens: Column) -> Column:
    """Adjacent token triples joined by ``_``, never spanning a clause mark or lone ``_``."""
    marked = breakers_as_null(tokens)
    return trigrams_of(marked, pairs_with_nulls(marked))


def bag_of_grams(unigram_col: Column, bigram_col: Column, trigram_col: Column) -> Column:
    """Unigrams, then bigrams, then trigrams in one flat array, duplicates kept."""
    return F.concat(unigram_col, bigram_col, trigram_col)
