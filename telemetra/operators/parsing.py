"""Lenient JSON parsing of log payloads, the way the points job reads its events.

An event is accepted when its UTF-8 text, after optional leading white space, begins with one
complete strict-JSON object; anything after that object is ignored.  A repeated key keeps its last
value.  Everything else is set aside with a reason, so no event disappears silently:

* ``null``       - the payload is null
* ``empty``      - zero bytes or only white space
* ``malformed``  - the text does not begin with a complete strict JSON value
* ``not_object`` - a complete JSON value that is not an object (``5``, ``null``, ``[1,2]``, a string)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.functions.jsonv import OBJECT_MAP_TYPE, keys_in_document_order, needs_written_text, numbers_as_written, typed_entries
from telemetra.functions.text import decode_utf8, is_blank
from telemetra.schemas import POSITION
from telemetra.session import prepare_session

PARSE_REASONS = ("null", "empty", "malformed", "not_object")


def computed_once(df: DataFrame, keep, exprs: dict) -> DataFrame:
    """Select ``keep`` plus named expressions, evaluating the expressions exactly once per row.

    The expressions are produced by a one-element ``inline`` generator; Catalyst does not push
    filters on generated columns below the generator, so a later filter on them cannot re-evaluate
    (re-parse, re-classify) the expressions.
    """
    packed = F.struct(*[e.alias(n) for n, e in exprs.items()])
    return df.select(*keep, F.inline(F.array(packed)))


def parse_events(log: DataFrame, with_keys: bool = False, typed: bool = False) -> DataFrame:
    """Add ``text`` (decoded payload), ``obj`` (map<string,variant>, null unless accepted) and
    ``reason`` (null when accepted).  With ``with_keys``, also ``keys`` in document order; with
    ``typed``, also ``ent``: the entries with their variant types (see ``typed_entries``).

    The payload is parsed exactly once per row: the parse happens inside a single-element
    ``inline`` so that later filters on ``reason`` cannot be pushed below it and re-parse.
    """
    prepare_session(log.sparkSession)
    text = decode_utf8(F.col("payload"))
    doc = F.try_parse_json(text)
    cols = [c for c in log.columns]
    out = computed_once(log, cols, {"text": text, "doc": doc})
    obj = F.col("doc").try_cast(OBJECT_MAP_TYPE)
    out = out.select(*cols, "text", obj.alias("obj"), F.col("doc").isNull().alias("_bad"))
    reason = (F.when(F.col("payload").isNull(), F.lit("null"))
              .when(is_blank(F.col("text")), F.lit("empty"))
              .when(F.col("_bad"), F.lit("malformed"))
              .when(F.col("obj").isNull(), F.lit("not_object")))
    out = out.withColumn("reason", reason).drop("_bad")
    if typed:
        out = computed_once(out, out.columns, {"ent": typed_entries(F.col("obj"))})
    if with_keys:
        out = out.withColumn("keys", F.when(F.col("reason").isNull(),
                                            keys_in_document_order(F.col("text"))))
    return out


def with_number_texts(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``written``: the event's entries with numbers as the text they were written as.

    It is null unless one of ``keys`` holds a number whose text can't be told from its value, so that few events
    are read a second time.
    """
    needed = F.exists(F.array(*[F.try_element_at("obj", F.lit(key)) for key in keys]), needs_written_text) if keys else F.lit(False)
    return computed_once(parsed, parsed.columns, {"written": F.when(needed, numbers_as_written(F.col("text")))})


def parse_json_lenient(log: DataFrame) -> DataFrame:
    """Accepted events with their top-level keys in document order (each key once)."""
    parsed = parse_events(log, with_keys=True)
    return parsed.where(F.col("reason").isNull()).select(*POSITION, "keys")


def parse_rejects(log: DataFrame) -> DataFrame:
    """Events that are not a JSON object, with position, reason and the raw payload."""
    parsed = parse_events(log)
    return parsed.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "payload")


def key_type_census(log: DataFrame) -> DataFrame:
    """Schema drift: per stream, top-level key and JSON type, the number of accepted events."""
    from telemetra.functions.jsonv import json_type_name

    parsed = parse_events(log).where(F.col("reason").isNull())
    entries = parsed.select("stream", F.explode("obj").alias("key", "value"))
    return (entries.groupBy("stream", "key", json_type_name(F.col("value")).alias("json_type"))
            .agg(F.count(F.lit(1)).alias("events")))
