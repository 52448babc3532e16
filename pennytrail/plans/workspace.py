"""Job input and output locations, with support for resuming interrupted jobs."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from pennytrail.sources import files, tables
from pennytrail.sources.scratch import new_scratch_path, scratch_scope
from pennytrail.sources.store import Store

# Subfolder for streaming checkpoints.
CHECKPOINTS = "checkpoints"


class Workspace:
    """A folder of input tables and a folder of output stores."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = str(data_dir)
        self.output_dir = str(output_dir or new_scratch_path(spark, "output"))

    def table(self, name: str) -> DataFrame:
        """Read an input table."""
        return tables.read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return tables.stream_table(self.spark, self.data_dir, name)

    def store(self, name: str, key: tuple[str, ...] = ()) -> Store:
        """Return the store for an output table."""
        return Store(self.spark, f"{self.output_dir}/{name}", key)

    def stores(self, folder: str = "") -> Iterator[Store]:
        """Recursively yield every store in the output folder."""
        subfolders = files.list_subfolders(self.spark, f"{self.output_dir}/{folder}")
        if any(name.startswith("write=") for name in subfolders):
            yield self.store(folder.rstrip("/"))
            return
        for name in subfolders:
            if name != CHECKPOINTS and not name.endswith(".parquet"):
                yield from self.stores(f"{folder}{name}/")

    def purge(self) -> None:
        """Call `Store.purge` on every store."""
        for store in self.stores():
            store.purge()

    def superseded(self) -> list[str]:
        """Return the obsolete paths across all stores."""
        return [
            f"{store.path}/{name}"
            for store in self.stores()
            for name in store.superseded()
        ]

    def stage(self, *inputs: str, **settings: object) -> Stage:
        """Create a stage identified by a fingerprint of the given input tables and settings."""
        paths = (
            tables.find_table_path(self.spark, self.data_dir, name)
            for name in sorted(inputs)
        )
        signatures = [
            (path, files.signature(self.spark, path)) for path in paths if path
        ]
        return Stage(self, "").then(state=signatures, **settings)

    def together(self, *actions: Callable[[], object]) -> list:
        """Run independent Spark actions concurrently and return their results in order."""
        thread_wrapper = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(len(actions) or 1) as pool:
            futures = [
                pool.submit(copy_context().run, thread_wrapper(fn)) for fn in actions
            ]
            return [future.result() for future in futures]


@dataclass(frozen=True)
class Stage:
    """A job step whose outputs are tagged with a fingerprint of its inputs.

    Outputs that already have the tag are skipped, so a restarted job resumes where it stopped,
    while changed inputs trigger a rebuild.
    """

    workspace: Workspace
    digest: str

    def tag(self, name: str = "from") -> str:
        """Return this stage's tag. The `from` tag identifies the inputs of an entire table."""
        return f"{name}.sha{self.digest}"

    def has_published(self, *names: str) -> bool:
        """Return whether all the named outputs are up to date."""
        return all(self.workspace.store(name).holds(self.tag()) for name in names)

    def then(self, **settings: object) -> Stage:
        """Create a downstream stage that depends on this stage and additional settings."""
        state = repr((self.digest, sorted(settings.items())))
        return Stage(self.workspace, hashlib.sha256(state.encode()).hexdigest()[:16])

    def under(self, folder: str) -> Stage:
        """Return a copy of this stage that publishes to a subfolder of the output folder."""
        parent = self.workspace
        child = Workspace(
            parent.spark, parent.data_dir, f"{parent.output_dir}/{folder}"
        )
        return Stage(child, self.digest)

    def publish(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite an output with `build()` unless it is up to date, and return the stored table.

        Intermediate tables created by `build` are deleted.
        """
        store = self.workspace.store(name)
        if self.has_published(name):
            return store.read()
        with scratch_scope(self.workspace.spark):
            return store.replace(build(), self.tag(), partition_by=partition_by)

    def publish_all(self, **builders: Callable[[], DataFrame]) -> dict[str, DataFrame]:
        """Publish independent outputs concurrently."""
        results = self.workspace.together(
            *(lambda name=name: self.publish(name, builders[name]) for name in builders)
        )
        return dict(zip(builders, results, strict=True))
