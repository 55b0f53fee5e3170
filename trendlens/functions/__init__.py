"""Column expressions. Every function here maps Columns to a Column and stays JVM-side."""

from trendlens.functions.text import (
    clean_text,
    code_points,
    date_text_valid,
    format_tokens,
    is_alphabetic,
    post_date,
    post_instant,
    split_pieces,
    words_of,
)

__all__ = [
    "clean_text", "code_points", "date_text_valid", "format_tokens", "is_alphabetic",
    "post_date", "post_instant", "split_pieces", "words_of",
]
