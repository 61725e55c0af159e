"""Lake layout and batch parameters.

A lake has three layers: the raw deliveries (read through a ``DeliveryStore``), the
processed layer of typed, renamed, audit-stamped tables, and the presentation layer
of reporting tables. The processed and presentation layers are also catalog databases
whose location is the layer's folder, so tables written by name can be read by path.
"""

from __future__ import annotations

import contextlib
import threading
import uuid
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import Column, SparkSession

_CONF_LOCK = threading.Lock()
LAYER_PROPERTY = "racing.lake.layer"
# Races of a partition where they are kept together: some ten thousand rows of results each.
RACES_TOGETHER = 4096
# Layer databases created by this process, the only ones a rebuild may drop.
_CREATED_LAYERS: set[str] = set()


@dataclass(frozen=True)
class Lake:
    """Storage roots and database names of the processed and presentation layers.

    ``races_per_partition`` sets how results and race_results are stored. With 1, each race
    has a partition folder of its own, which can be read or dropped alone. A file for each
    race gets slow with tens of thousands of races, so lakes read as a whole keep a range
    of race ids in each partition (see ``RACES_TOGETHER``). It must not change while the
    lake's files stay.
    """

    root: str
    processed_db: str = "processed"
    presentation_db: str = "presentation"
    races_per_partition: int = 1

    @property
    def processed_path(self) -> str:
        return f"{self.root.rstrip('/')}/processed"

    @property
    def presentation_path(self) -> str:
        return f"{self.root.rstrip('/')}/presentation"

    def processed(self, name: str) -> str:
        """Catalog name of a processed table."""
        return f"{self.processed_db}.{name}"

    def presentation(self, name: str) -> str:
        """Catalog name of a presentation table."""
        return f"{self.presentation_db}.{name}"

    def processed_folder(self, name: str) -> str:
        return f"{self.processed_path}/{name}"

    def presentation_folder(self, name: str) -> str:
        return f"{self.presentation_path}/{name}"

    def create_layers(self, spark: SparkSession, replace: bool = False) -> None:
        """Create both layer databases at their folders; ``replace`` starts a backfill.

        A backfill drops layers that this process created. Those of an earlier process
        stay, and the backfill overwrites their tables one by one. A database that no
        lake made is never taken over: the call fails.
        """
        for db, path in (
            (self.processed_db, self.processed_path),
            (self.presentation_db, self.presentation_path),
        ):
            key = f"{spark.sparkContext.applicationId}|{db}|{path}"
            if spark.catalog.databaseExists(db) and key not in _CREATED_LAYERS:
                described = spark.sql(f"DESCRIBE DATABASE EXTENDED {db}").collect()
                if not any(LAYER_PROPERTY in str(row[1]) for row in described):
                    raise RuntimeError(f"database {db} was not made by a lake; choose another name")
            elif replace and spark.catalog.databaseExists(db):
                spark.sql(f"DROP DATABASE {db} CASCADE")
            if not spark.catalog.databaseExists(db):
                spark.sql(f"CREATE DATABASE {db} LOCATION '{path}' WITH DBPROPERTIES ('{LAYER_PROPERTY}' = 'true')")
                _CREATED_LAYERS.add(key)


@dataclass(frozen=True)
class Batch:
    """One load: where the data came from, which delivery, and the load time.

    ``load_time`` of None stamps rows with the query's ``current_timestamp()``; a fixed
    value makes the audit columns reproducible. Where rows of several deliveries load
    together, ``file_date`` is the column that tells them apart.
    """

    data_source: str
    file_date: str | Column | None = None
    load_time: datetime | None = field(default=None)

    def for_date(self, file_date: str | None) -> "Batch":
        return Batch(self.data_source, file_date, self.load_time)


def utc(year: int, month: int, day: int, hour: int = 0) -> datetime:
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints (``spark.checkpoint.dir``)."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Point ``SparkContext.checkpoint`` at the shared checkpoint folder and return it."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_workspace(spark: SparkSession, prefix: str) -> str:
    """A fresh folder under the shared checkpoint folder, unique to this call."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def new_lake(spark: SparkSession, prefix: str = "lake", races_per_partition: int = 1) -> Lake:
    """A lake in a fresh workspace with database names of its own."""
    tag = uuid.uuid4().hex[:10]
    root = f"{checkpoint_root(spark)}/{prefix}-{tag}"
    return Lake(root, f"processed_{tag}", f"presentation_{tag}", races_per_partition)


@contextlib.contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a session setting for the duration of a block and restore the old value.

    The lock keeps two threads of this process from interleaving their changes of
    the same session; other writers of the session are not covered.
    """
    with _CONF_LOCK:
        old = spark.conf.get(key, None)
        spark.conf.set(key, value)
        try:
            yield
        finally:
            if old is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, old)
