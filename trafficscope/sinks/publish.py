"""Publishing verdicts to subscription channels.

Every scored record, normal ones included, is published as ``message`` on
``channel``.  The caller supplies a client factory; each task opens one client
for its whole partition and streams its rows through it, so no data passes
through the driver.  The batch is persisted first, so publishing and the
accounting of what was published read the same rows and publish each once.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from typing import Protocol

from pyspark import StorageLevel, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Publish clients run inside tasks; ship their code with them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class PublishClient(Protocol):
    def publish(self, channel: str, message: str) -> None: ...

    def close(self) -> None: ...

    def abort(self) -> None:
        """Called instead of ``close`` when the task fails; it will be tried again."""


ClientFactory = Callable[[], PublishClient]


def publish(df: DataFrame, client_factory: ClientFactory, channel_col: str = "channel",
            message_col: str = "message") -> None:
    """Publish every row of ``df`` through one client per partition."""

    def send(rows):
        client = client_factory()
        try:
            for row in rows:
                client.publish(row[0], row[1])
        except BaseException:
            client.abort()
            raise
        client.close()

    df.select(channel_col, message_col).foreachPartition(send)


def publish_batch(df: DataFrame, client_factory: ClientFactory) -> DataFrame:
    """Persist a batch, publish each of its rows once, and return the persisted rows.

    Later actions on the returned frame (accounting, archiving) reuse the
    persisted rows instead of re-evaluating the batch; the caller unpersists.
    """
    batch = df.persist(StorageLevel.MEMORY_AND_DISK)
    publish(batch, client_factory)
    return batch


def publish_to_files(df: DataFrame, folder: str) -> None:
    """Publish as JSON lines in a shared folder; Spark commits them only when every task has succeeded."""
    df.select("channel", "message").write.mode("overwrite").json(folder)


def read_published(spark, folder: str) -> DataFrame:
    """What was published to files under ``folder``: one row per publication."""
    return spark.read.schema("channel string, message string").option("recursiveFileLookup", "true").json(folder)


class RedisPublisher:
    """Client factory for Redis pub/sub; host and credentials come from the caller."""

    def __init__(self, host: str, port: int = 6379, db: int = 0, password: str | None = None):
        self.host, self.port, self.db, self.password = host, port, db, password

    def __call__(self):
        import redis  # imported on the executor, only when this sink is used

        conn = redis.Redis(host=self.host, port=self.port, db=self.db, password=self.password)
        return _RedisClient(conn)


class _RedisClient:
    def __init__(self, conn):
        self._pipe = conn.pipeline(transaction=False)
        self._pending = 0

    def publish(self, channel: str, message: str) -> None:
        self._pipe.publish(channel, message)
        self._pending += 1
        if self._pending >= 1000:
            self._pipe.execute()
            self._pending = 0

    def close(self) -> None:
        if self._pending:
            self._pipe.execute()

    def abort(self) -> None:
        """Drop what has not been sent; the retried task sends its rows again."""
