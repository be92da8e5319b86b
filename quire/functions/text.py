"""Text helpers: word splitting, stop words and the model input text."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A word is a maximal run of Unicode letters and digits.
WORD_PATTERN = r"[\p{L}\p{N}]+"

# English stop words removed from the keyword word cloud: the standard English
# list of the NLTK corpus, in its own order.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you you're you've you'll you'd your yours "
    "yourself yourselves he him his himself she she's her hers herself it it's its "
    "itself they them their theirs themselves what which who whom this that that'll "
    "these those am is are was were be been being have has had having do does did "
    "doing a an the and but if or because as until while of at by for with about "
    "against between into through during before after above below to from up down in "
    "out on off over under again further then once here there when where why how all "
    "any both each few more most other some such no nor not only own same so than too "
    "very s t can will just don don't should should've now d ll m o re ve y ain aren "
    "aren't couldn couldn't didn didn't doesn doesn't hadn hadn't hasn hasn't haven "
    "haven't isn isn't ma mightn mightn't mustn mustn't needn needn't shan shan't "
    "shouldn shouldn't wasn wasn't weren weren't won won't wouldn wouldn't"
).split()


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """A text without the white space at its ends."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def words(c: Column | str) -> Column:
    """Array of the lower-cased words of a text; empty for an empty text."""
    return F.transform(F.regexp_extract_all(_col(c), F.lit(WORD_PATTERN), 0),
                       lambda w: F.lower(w))


def is_json(c: Column | str) -> Column:
    """Whether a text is exactly one JSON value; blank, doubled or trailing text is not.

    The text is read as the first of two array elements.  The second, its own
    hash, is missing if the text closes the array itself.
    """
    mark = F.xxhash64(_col(c)).cast("string")
    values = F.from_json(F.concat(F.lit("["), _col(c), F.lit(","), mark, F.lit("]")), "array<string>",
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.coalesce((F.size(values) == 2) & (F.get(values, F.lit(1)) == mark), F.lit(False))


def article_text(headline_main: Column | str = "headline.main",
                 lead: Column | str = "lead_paragraph") -> Column:
    """Headline, one space, lead paragraph; null when either part is null."""
    return F.concat(_col(headline_main), F.lit(" "), _col(lead))
