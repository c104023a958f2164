"""Polls: periodic full snapshots of the source, whose rows may be delivered more than once."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from snapferry.functions.values import lenient_flag, strict_flag, utc_timestamp_literal
from snapferry.operators.relational import union_all
from snapferry.spec import TableSpec


@dataclass(frozen=True, order=True)
class Poll:
    """A poll's number and timestamp. The timestamp is the maximum polled_at across its rows."""

    number: int
    time: datetime

    def __str__(self) -> str:
        return f"poll {self.number} of {self.time.isoformat()}"


def map_to_poll_rows(df: DataFrame, spec: TableSpec, poll: Poll) -> DataFrame:
    """Map source rows to the poll table schema, adding poll_no and polled_at."""
    poll_df = df.withColumns(
        {"poll_no": lit(poll.number), "polled_at": utc_timestamp_literal(poll.time)}
    )
    return normalize_flag_types(poll_df, spec)


def normalize_flag_types(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Convert flags of other types to 1 or 0, as a sync would parse them, so that landed polls share one schema."""
    flag_exprs = {}
    for field in spec.fields:
        if field.is_flag and df.schema[field.name].dataType != field.type:
            flag = (strict_flag if field.name == "production" else lenient_flag)(
                df, field.name
            )
            flag_exprs[field.name] = when(
                col(field.name).isNotNull(), flag.cast("int")
            ).cast(field.type)
    return df.withColumns(flag_exprs).select(*spec.columns)


def find_polls(*tables: DataFrame) -> list[Poll]:
    """Return the polls present in any of the tables, in ascending order. Collects one row per poll to the driver."""
    poll_times_df = union_all(df.select("poll_no", "polled_at") for df in tables)
    return sorted(
        Poll(*row)
        for row in poll_times_df.groupBy("poll_no").agg(F.max("polled_at")).collect()
    )


def find_poll_numbers(*tables: DataFrame) -> list[int]:
    return [poll.number for poll in find_polls(*tables)]


def project_poll_spec(spec: TableSpec, *columns: str) -> TableSpec:
    """Project a poll table spec to poll_no, polled_at, its key and the given columns."""
    return spec.only("poll_no", "polled_at", spec.key, *columns)


def deduplicate_poll_rows(df: DataFrame, *columns: str) -> DataFrame:
    """Select poll_no and `columns`, dropping duplicate deliveries. `columns` must include the key."""
    return df.select("poll_no", *columns).distinct()
