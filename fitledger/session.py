"""SparkSession setup, shared scratch storage and related utilities."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from io import BytesIO
from pathlib import Path, PurePosixPath
from typing import Any, TypeVar
from urllib.parse import urlparse
from weakref import WeakSet
from zipfile import ZipFile

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitledger.sources import files

Item = TypeVar("Item")
Result = TypeVar("Result")

# The RocksDB state store is required for timers and keeps large state off the JVM heap.
ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.scheduler.mode": "FAIR",
    # Recording the Python call site of every column expression doubles the time it takes to build a query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    **ROCKSDB_STATE_STORE_SETTINGS,
}

_setup_lock = threading.RLock()
_contexts_with_library: WeakSet = WeakSet()


def build_session(
    app_name: str = "fitledger", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the library's tuned defaults, overridden by ``settings``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Return a session with ``settings`` applied on top of the current config, without modifying ``spark``."""
    current_conf = spark.conf.getAll
    if settings.items() <= current_conf.items():
        return spark
    new_session = spark.newSession()
    for name, value in {
        **current_conf,
        **settings,
    }.items() - new_session.conf.getAll.items():
        if new_session.conf.isModifiable(name) or name.startswith("spark.fitledger."):
            new_session.conf.set(name, value)
    return new_session


def _checkpoint_root(spark: SparkSession) -> str:
    """This application's own folder below ``spark.checkpoint.dir``, which may have been set after Spark started."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _setup_lock:
        current_dir = sc.getCheckpointDir()
        if configured_dir and (
            current_dir is None
            or str(PurePosixPath(urlparse(configured_dir).path)) not in current_dir
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None and sc.master.startswith("local"):
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="fitledger-"))
        elif current_dir is None:
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """A new path below ``spark.checkpoint.dir``. Only a local session may leave that setting out."""
    return f"{_checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Create a scratch directory and delete it on exit."""
    temp_dir = new_scratch_path(spark, label)
    fs, hadoop_path = files.locate(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    try:
        yield temp_dir
    finally:
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage so the result survives executor loss."""
    _checkpoint_root(rows.sparkSession)
    return rows.checkpoint()


def distribute_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers, whether or not it is installed on the executors."""
    with _setup_lock:
        if spark.sparkContext in _contexts_with_library:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            buffer = BytesIO()
            with ZipFile(buffer, "w", strict_timestamps=False) as archive:
                for module in package_dir.rglob("*.py"):
                    archive.write(module, module.relative_to(package_dir.parent))
            path = f"{new_scratch_path(spark, 'fitledger')}.zip"
            files.write_bytes(spark, path, buffer.getvalue())
            spark.sparkContext.addPyFile(path)
        _contexts_with_library.add(spark.sparkContext)


def create_local_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a small collection of dicts. Missing fields become null; extra keys are ignored."""
    spark_schema = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema)), spark_schema
    )


def run_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> list[Result]:
    """Submit Spark jobs for up to ``max_workers`` items concurrently and return the results in input order."""

    def run_in_scheduler_pool(item: Item) -> Result:
        # Use one fair scheduler pool per thread so one fit's many short jobs do not queue behind another's long stage.
        spark.sparkContext.setLocalProperty(
            "spark.scheduler.pool", threading.current_thread().name
        )
        return work(item)

    with ThreadPoolExecutor(max_workers, "fitledger") as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run_in_scheduler_pool), item)
            for item in items
        ]
        return [future.result() for future in futures]
