"""Literals for values that ``lit`` builds slowly or shifts by the session time zone."""

import json
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def collection_literal(value: list | dict, data_type: str) -> Column:
    """Build a single literal from a collection of bounded size.

    The collection is sent to the JVM as one JSON string, which Spark constant-folds during
    planning; ``lit`` would need a JVM call and an expression node for every element.
    """
    return F.from_json(F.lit(json.dumps(value)), data_type)


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal in UTC. Naive datetimes are assumed to be in UTC."""
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
