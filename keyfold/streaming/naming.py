"""Named streaming state: checkpoint locations derived from names the user chose.

Spark ties a streaming query's state to its checkpoint folder.  Without an
explicit name a query gets a fresh folder on every start and silently loses
its state; with the same folder it resumes.  Spark also accepts, without a
word, a restart whose grouping key changed to another column of the same
type, mixing old and new keys in one store.  :class:`NamedQuery` therefore:

* derives the checkpoint folder from an application id and a query name;
* refuses (strict) or warns about (default) queries without a name;
* records the names, keys and stateful steps of the plan beside the
  checkpoint and refuses a restart whose stateful part changed, so that such
  a change has to run under new names.
"""

from __future__ import annotations

import json
import os
import uuid
import warnings
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class NamingError(ValueError):
    """A streaming job's state is unnamed (strict mode) or its stateful plan changed."""


def use_rocksdb_state(spark: SparkSession) -> None:
    """Durable, larger-than-memory state with a change log per committed batch.

    Set before a query starts; the checkpoint then keeps these choices.
    """
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    spark.conf.set("spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")


@dataclass
class NamedQuery:
    """A streaming query whose state lives under ``<root>/<app_id>/<name>``.

    A job declares its stateful steps with :meth:`hold`, from its own arguments.
    Without a name the query runs in a new folder, so a restart begins from
    nothing; ``strict`` refuses that.
    """

    root: str
    app_id: str
    name: str | None = None
    strict: bool = False
    stateful: list[tuple[str, str, str]] = field(default_factory=list, init=False)

    def hold(self, *steps: tuple[str, str | None, str]) -> list[str]:
        """Take the job's stateful steps, source first, as ``(step, store name, grouping key)``.

        Everything without a name is reported at once, as a warning or, if
        strict, as an error.  Returns the store names; steps without one get a
        name from their position.
        """
        unnamed = [f"store of {step}" for step, store, _ in steps if not store]
        if not self.name:
            unnamed.insert(0, "query")
        if unnamed:
            msg = f"without an explicit name: {', '.join(unnamed)}; a restart or an edit of the job would lose this state"
            if self.strict:
                raise NamingError(msg)
            warnings.warn(msg, stacklevel=3)
        self.name = self.name or f"unnamed-{uuid.uuid4().hex}"
        self.stateful = [(step, store or f"{step}_{i}", key) for i, (step, store, key) in enumerate(steps)]
        return [store for _, store, _ in self.stateful]

    @property
    def checkpoint(self) -> str:
        if not self.name:
            raise NamingError("an unnamed query has no checkpoint before it starts")
        return os.path.join(self.root, self.app_id, self.name)

    @property
    def signature_path(self) -> str:
        return os.path.join(self.checkpoint, "_stateful_plan")

    def recorded(self, spark: SparkSession) -> list[list[str]] | None:
        """Stateful steps of the job that owns the checkpoint; None before its first start."""
        try:
            lines = spark.read.text(self.signature_path).collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        return json.loads(lines[0].value) if lines else None

    def check_and_record(self, spark: SparkSession) -> None:
        """Refuse a restart whose stateful steps, store names or keys changed."""
        old, new = self.recorded(spark), [list(s) for s in self.stateful]
        if old is None:
            spark.createDataFrame([(json.dumps(new),)], "value string").coalesce(1).write.mode("overwrite").text(self.signature_path)
        elif old != new:
            raise NamingError(
                f"query {self.name!r} was started with stateful steps {old} and is now {new}; "
                "run the changed job under new names (and migrate its state) instead"
            )

    def store_operator(self, spark: SparkSession, store_name: str) -> int:
        """Operator id of the stateful step that owns ``store_name``.

        Spark numbers stateful operators from the sink back to the source.
        """
        names = [store for _, store, _ in self.recorded(spark) or []]
        if store_name not in names:
            raise NamingError(f"query {self.name!r} has no store {store_name!r}, only {names}")
        return len(names) - 1 - names.index(store_name)
