"""A second, more tolerant reading of JSON events that strict parsing refused.

Two liberties are taken.  Keys and strings may stand in single quotes: a double quote inside them is ordinary text
and ``\\'`` is a single quote.  ``NaN``, ``Infinity`` and ``-Infinity`` may stand as values and count as null.  The
text is rewritten to strict JSON and then read by the usual rules, so everything else stays an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.functions.text import decode_utf8
from telemetra.operators.points import classify_points

# A text falls into quoted strings, stretches without quotes, and quotes that nothing closes.  The possessive
# repeats keep matching free of recursion, whatever a string's length.
_PIECE = r"""(?s)"[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+'|[^"']++|["']"""
_NOT_A_NUMBER = r"(?<![\w.+-])(?:NaN|-?Infinity)(?![\w.+-])"


def _in_double_quotes(piece: Column) -> Column:
    """A single-quoted string as a strict JSON string; other escapes stay as they are."""
    inner = F.substring(piece, F.lit(2), F.length(piece) - 2)
    escaped = F.regexp_replace(inner, r'(?s)\G((?:[^"\\]|\\.)*+)"', r'$1\\"')
    plain = F.regexp_replace(escaped, r"(?s)\G((?:[^\\]|\\[^'])*+)\\'", "$1'")
    return F.concat(F.lit('"'), plain, F.lit('"'))


def strict_json(text: Column) -> Column:
    """The text with single-quoted strings and values that are no numbers rewritten to strict JSON."""
    pieces = F.regexp_extract_all(text, F.lit(_PIECE), 0)
    rewritten = F.transform(pieces, lambda piece: (
        F.when(piece.startswith("'") & (F.length(piece) > 1), _in_double_quotes(piece))
        .when(piece.startswith('"'), piece)
        .otherwise(F.regexp_replace(piece, _NOT_A_NUMBER, "null"))))
    return F.array_join(rewritten, "")


def recovered_points(events: DataFrame) -> DataFrame:
    """Malformed events (envelope rows) classified as points by the tolerant reading; see ``classify_points``."""
    return classify_points(events.withColumn("payload", strict_json(decode_utf8(F.col("payload"))).cast("binary")))
