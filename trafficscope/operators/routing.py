"""Publication channels, messages and subscription filters.

A verdict is published on the channel ``protocol_type.service`` with the
message ``protocol_type,service,verdict``; tags are used exactly as parsed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def channel_of(tags: list[str]) -> Column:
    return F.concat_ws(".", *[F.col(t) for t in tags])


def message_of(tags: list[str], verdict_col: str = "verdict") -> Column:
    return F.concat_ws(",", *[F.col(t) for t in tags], F.col(verdict_col))


def route_messages(df: DataFrame, tags: tuple[str, ...] = ("protocol_type", "service"),
                   verdict_col: str = "verdict") -> DataFrame:
    """Add ``channel`` and ``message`` to verdict rows."""
    return df.withColumns({
        "channel": channel_of(list(tags)),
        "message": message_of(list(tags), verdict_col),
    })


def filter_subscription(df: DataFrame, protocol_type: str | None = None,
                        service: str | None = None) -> DataFrame:
    """Rows whose tags equal the requested ones exactly; ``None`` matches any value.

    Both verdicts are kept.  On a stored table the equality filters are pushed
    into the scan.
    """
    out = df
    if protocol_type is not None:
        out = out.filter(F.col("protocol_type") == protocol_type)
    if service is not None:
        out = out.filter(F.col("service") == service)
    return out


def archive_line(verdict_col: str = "verdict", tags: tuple[str, ...] = ("protocol_type", "service")) -> Column:
    """The text archive form ``(verdict,(tag1,tag2))``."""
    return F.concat(F.lit("("), F.col(verdict_col), F.lit(",("),
                    F.concat_ws(",", *[F.col(t) for t in tags]), F.lit("))"))
