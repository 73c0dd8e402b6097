"""The quarantine table: rejected messages with their raw text and reason."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_quarantine(rejected: DataFrame, path: str, batch_id: int | None = None) -> None:
    """Write rejected rows; with ``batch_id`` into that batch's own folder (replays overwrite it)."""
    target = path if batch_id is None else f"{path.rstrip('/')}/batch_id={int(batch_id)}"
    rejected.write.mode("overwrite").parquet(target)
