"""telemetra: Spark jobs that turn partitioned logs of JSON telemetry into analysis-ready tables.

The library reads append-only event logs (one envelope row per event), converts schemaless
metric events into time-series points, decodes typed device readings, flattens nested hardware
reports and indexes free-form events as documents.  Every transform is a DataFrame -> DataFrame
function built from Spark SQL expressions, so the same code serves batch reads and Structured
Streaming micro-batches.
"""

from telemetra.session import prepare_session

__all__ = ["prepare_session"]
