"""Free-form JSON events -> documents for a search index.

The document source is the event text exactly as written.  Only the index's mapped keys are typed:
``id`` (keyword), ``t`` (date) and ``v`` (float); every other key stays only in the source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from telemetra.functions.jsonv import as_string, is_json_number, needs_written_text, number_truncated_to_long, variant_type
from telemetra.functions.timecols import ms_in_range, zoned_timestamp
from telemetra.operators.parsing import parse_events, with_number_texts
from telemetra.schemas import POSITION

# Indexed document with the default mapping.
DOCUMENT = T.StructType([
    T.StructField("stream", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("source", T.StringType()),
    T.StructField("id", T.StringType()), T.StructField("t", T.TimestampType()),
    T.StructField("v", T.FloatType()),
])

# Mapping of the event index: mapped key -> index type.
DEFAULT_MAPPING = {"id": "keyword", "t": "date", "v": "float"}

_DIGITS = r"^[0-9]+\z"
_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_ISO_LOCAL = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?\z"


def _is_absent(x: Column) -> Column:
    t = variant_type(x)
    return t.isNull() | (t == "VOID")


def keyword_value(x: Column, key: str):
    t = variant_type(x)
    bad = t.startswith("OBJECT") | t.startswith("ARRAY")
    written = F.when(needs_written_text(x), as_string(F.try_element_at("written", F.lit(key))))
    return F.when(~_is_absent(x) & ~bad, F.coalesce(written, as_string(x))), bad


def iso_text_to_timestamp(s: Column) -> Column:
    """ISO-8601 date or date-time; a zone converts to UTC, none means UTC."""
    whole = (F.when(s.rlike(_ISO_DATE), F.concat(s, F.lit("T00:00:00Z")))
             .when(s.rlike(_ISO_LOCAL), F.concat(s, F.lit("Z"))).otherwise(s))
    return zoned_timestamp(whole)


def date_value(x: Column, key: str):
    t = variant_type(x)
    s = F.try_variant_get(x, "$", "string")
    ms_num = number_truncated_to_long(x)
    ms_txt = F.when(s.rlike(_DIGITS), s.try_cast("long"))
    from_ms = lambda ms: F.when(ms_in_range(ms), F.timestamp_millis(ms))
    value = (F.when(is_json_number(x), from_ms(ms_num))
             .when(t == "STRING", F.coalesce(from_ms(ms_txt), iso_text_to_timestamp(s))))
    return value, ~_is_absent(x) & value.isNull()


def float_value(x: Column, key: str):
    t = variant_type(x)
    s = F.try_variant_get(x, "$", "string")
    value = (F.when(is_json_number(x), F.variant_get(x, "$", "double").cast("float"))
             .when((t == "STRING") & s.rlike(_NUMBER_TEXT), s.cast("double").cast("float")))
    return value, ~_is_absent(x) & value.isNull()


_TYPERS = {"keyword": keyword_value, "date": date_value, "float": float_value}


def validate_mapping(mapping: dict) -> dict:


    """Check that every mapped key has a supported index type; returns a copy."""
    for key, kind in mapping.items():
        if kind not in _TYPERS:
            raise ValueError(f"unsupported index type {kind!r} for key {key!r}")
    return dict(mapping)


def classify_documents(log: DataFrame, mapping: dict = DEFAULT_MAPPING, keep=()) -> DataFrame:
    """Every log row with ``source``, typed mapped keys and ``reason`` (null when indexable)."""
    mapping = validate_mapping(mapping)
    parsed = with_number_texts(parse_events(log), [key for key, kind in mapping.items() if kind == "keyword"])
    typed, reason = [], F.col("reason")
    for key, kind in mapping.items():
        value, bad = _TYPERS[kind](F.try_element_at(F.col("obj"), F.lit(key)), key)
        typed.append(value.alias(key))
        reason = F.coalesce(reason, F.when(bad, F.lit(f"bad_{key}")))
    return parsed.select(*POSITION, *keep, "ingest_ts", "payload",
                         F.col("text").alias("source"), *typed, reason.alias("reason"))


def index_projection(log: DataFrame, mapping: dict = DEFAULT_MAPPING) -> DataFrame:


    """Indexable documents: position, source text and the typed mapped keys."""
    c = classify_documents(log, mapping)
    return c.where(F.col("reason").isNull()).select(*POSITION, "source", *mapping.keys())


def document_rejects(log: DataFrame, mapping: dict = DEFAULT_MAPPING) -> DataFrame:


    """Events the index refuses, with position, reason and raw payload."""
    c = classify_documents(log, mapping)
    return c.where(F.col("reason").isNotNull()).select(*POSITION, "reason", "payload")


def bulk_index_lines(docs: DataFrame, index: str, with_id: bool = False) -> DataFrame:
    """Action line and single-line source per document.  Without an id, a replayed event becomes
    a separate document; with ``with_id`` the id is derived from the stream position."""
    if with_id:
        action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                             position_id().alias("_id")).alias("index")))
    else:
        action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index")).alias("index")))
    line = F.regexp_replace(F.col("source"), r"[\r\n]", " ")
    return docs.select(*POSITION, action.alias("action"), line.alias("source_line"))


def position_id() -> Column:
    """Document id from the stream position: 'stream/partition/offset'."""
    return F.concat_ws("/", F.col("stream"), F.col("partition").cast("string"),
                       F.col("offset").cast("string"))


def position_bucket(doc_id: Column, block: int = 1 << 20) -> Column:
    """Bucket of a position-derived id ('stream/partition/offset'): stream, partition and offset
    block, so documents of one stretch of a partition share a bucket."""
    offset = F.regexp_extract(doc_id, r"([0-9]+)$", 1).cast("long")
    return F.concat(F.regexp_extract(doc_id, r"^(.*)/[0-9]+$", 1), F.lit("/"),
                    F.floor(offset / F.lit(block)).cast("string"))
