"""Text and date expressions shared by every pipeline.

The word rules follow the original job exactly:

* cleaning deletes every ASCII apostrophe and dollar sign and nothing else;
* a text splits at each single space (tabs, newlines and other blanks do not split);
* a piece counts only if it is non-empty and made of Unicode letters alone, so a word
  with attached punctuation, a hashtag, a handle, a link or a digit drops out whole.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole-string anchors: with ``^...$`` Java would accept a trailing line break.
LETTERS_ONLY = r"\A\p{L}+\z"
# Separators of the mention-matching word split: anything but letters, digits, underscore.
NON_WORD_RUN = r"[^\p{L}\p{N}_]+"
ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def clean_text(text) -> Column:
    """Delete every ``'`` and ``$``."""
    return F.translate(_c(text), "'$", "")


def date_text_valid(text) -> Column:
    """Parse ``yyyy-MM-dd`` text to a date; NULL when the text is not exactly a valid date."""
    t = _c(text)
    return F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))


def post_date(created_at) -> Column:
    """Calendar date written before the first ``T`` of an ISO timestamp; NULL if invalid.

    The text is cut rather than converted, so the result never depends on a time zone.
    """
    return date_text_valid(F.substring_index(_c(created_at), "T", 1))


def post_instant(created_at) -> Column:
    """The instant of an ISO-8601 timestamp with ``Z`` or a numeric offset, as a timestamp."""
    c = _c(created_at)
    return F.coalesce(
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ssXXX")),
        F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")),
    )


def wall_micros(at) -> Column:
    """Microseconds from 1970 to a wall-clock time; no time zone, and so no clock change, plays a part."""
    c = _c(at)
    minutes = F.datediff(c, F.lit("1970-01-01").cast("date")).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def split_pieces(text) -> Column:
    """Pieces of a text split at every single space; two spaces give an empty piece."""
    return F.split(_c(text), " ", -1)


def is_alphabetic(piece) -> Column:
    """True when the piece is non-empty and every character is a Unicode letter."""
    return _c(piece).rlike(LETTERS_ONLY)


def words_of(text) -> Column:
    """Lower-cased words split at runs of non letters/digits/underscore, empties removed."""
    return F.filter(F.split(F.lower(_c(text)), NON_WORD_RUN, -1), lambda w: w != F.lit(""))


def format_tokens(tokens) -> Column:
    """Render an ordered token array as ``{a, b, c}``."""
    return F.concat(F.lit("{"), F.array_join(_c(tokens), ", "), F.lit("}"))


def code_points(text) -> Column:
    """Length in Unicode code points (``length`` counts code points, not UTF-16 units)."""
    return F.length(_c(text))
