"""Text expressions for review cleaning, tokens, trigrams and phrase merging.

Everything here is a native Spark expression, so it runs inside whole-stage
code generation (or, for the array lambdas, in the JVM's interpreted
higher-order functions) without shipping rows to Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every ASCII punctuation character (0x21-0x2F, 0x3A-0x40, 0x5B-0x60,
# 0x7B-0x7E), the digits 0-9 (0x30-0x39), CR, tab and LF.
CLEAN_PATTERN = r"[\x21-\x40\x5B-\x60\x7B-\x7E\r\t\n]"

# Everything but ASCII letters and digits.
NAME_PATTERN = r"[^a-zA-Z0-9]"

# Word separators: the whitespace class of Java regular expressions.
SEPARATOR_PATTERN = r"\s"

# Spark ML's default English stop words (StopWordsRemover, "english"), in the
# order Spark ships them.  181 words; they hold "not", "no" and "don't" but not
# the cleaned form "dont".
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your",
    "yours", "yourself", "yourselves", "he", "him", "his", "himself", "she",
    "her", "hers", "herself", "it", "its", "itself", "they", "them", "their",
    "theirs", "themselves", "what", "which", "who", "whom", "this", "that",
    "these", "those", "am", "is", "are", "was", "were", "be", "been", "being",
    "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of",
    "at", "by", "for", "with", "about", "against", "between", "into", "through",
    "during", "before", "after", "above", "below", "to", "from", "up", "down",
    "in", "out", "on", "off", "over", "under", "again", "further", "then",
    "once", "here", "there", "when", "where", "why", "how", "all", "any",
    "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor",
    "not", "only", "own", "same", "so", "than", "too", "very", "s", "t", "can",
    "will", "just", "don", "should", "now", "i'll", "you'll", "he'll",
    "she'll", "we'll", "they'll", "i'd", "you'd", "he'd", "she'd", "we'd",
    "they'd", "i'm", "you're", "he's", "she's", "it's", "we're", "they're",
    "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't",
    "weren't", "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't",
    "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't", "couldn't",
    "cannot", "could", "here's", "how's", "let's", "ought", "that's",
    "there's", "what's", "when's", "where's", "who's", "why's", "would",
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(text: str | Column, replacement: str = "") -> Column:
    """Deletes ASCII punctuation, digits, CR, tab and LF.

    Characters are deleted rather than replaced by default, so words on either
    side of a line break or hyphen fuse.  Non-ASCII punctuation, accents,
    emoji and spaces are kept; null stays null.
    """
    return F.regexp_replace(_col(text), CLEAN_PATTERN, replacement)


def normalize_name(name: str | Column) -> Column:
    """A business name reduced to ASCII letters and digits, case kept."""
    return F.regexp_replace(_col(name), NAME_PATTERN, "")


def tokenize(text: str | Column) -> Column:
    """Lower-cases and splits at every single whitespace character.

    Matches Spark ML's ``Tokenizer``: a run of two separators yields an empty
    word, a leading separator an empty first word, trailing empty words are
    dropped, and the empty text yields one empty word.
    """
    lowered = F.lower(_col(text))
    stripped = F.regexp_replace(lowered, SEPARATOR_PATTERN + r"+\z", "")
    return (
        F.when(lowered == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, SEPARATOR_PATTERN, -1))
    )


def remove_stop_words(words: str | Column, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drops stop words (case-insensitively), keeping order, repeats and empties.

    A long literal ``IN`` list is planned as a hash-set lookup.
    """
    stop = [w.lower() for w in stop_words]
    return F.filter(_col(words), lambda w: ~F.coalesce(F.lower(w).isin(*stop), F.lit(False)))


def drop_empty(words: str | Column) -> Column:
    """Removes empty words from an array."""
    return F.array_remove(_col(words), "")


def trigrams(words: str | Column) -> Column:
    """Space-joined runs of three consecutive words, skipping any with an empty word."""
    w = _col(words)
    grams = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3),
        lambda i: F.when(
            (F.element_at(w, i + 1) != "") & (F.element_at(w, i + 2) != "") & (F.element_at(w, i + 3) != ""),
            F.concat_ws(" ", F.element_at(w, i + 1), F.element_at(w, i + 2), F.element_at(w, i + 3)),
        ),
    )
    return F.when(F.size(w) >= 3, F.filter(grams, lambda g: g.isNotNull())).otherwise(
        F.array().cast("array<string>")
    )


def merge_phrases(text: str | Column, phrases: Sequence[str]) -> Column:
    """Rewrites each phrase ``a b c`` as the token ``a_b_c``, phrase by phrase.

    Each phrase replaces every non-overlapping occurrence, left to right, as a
    plain substring, and later phrases see earlier replacements, so ``a b c``
    then ``c d e`` turns ``a b c d e`` into ``a_b_c_d_e``.  The phrase list is
    a bounded top-k, inlined as literals.
    """
    out = _col(text)
    for phrase in phrases:
        out = F.replace(out, F.lit(phrase), F.lit(phrase.replace(" ", "_")))
    return out
