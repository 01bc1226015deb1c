"""Helpers for Spark session setup, shared scratch storage and concurrent jobs."""

from __future__ import annotations

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from typing import TypeVar

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from careatlas.sources.storage import StoragePath

T = TypeVar("T")

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Exceptions raised by a failed Spark action.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_SHIP_PACKAGE_LOCK = threading.Lock()

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when all partitions of one side are small at runtime.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5.0",
    # There are a few hundred sketches (one per department and group): avoid the sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # The heaviest aggregations deduplicate wide, mostly distinct rows, so a first-level map only adds overhead.
    "spark.sql.codegen.aggregate.map.twolevel.enabled": "false",
    # Recording the Python call site of every column costs several JVM calls per column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "careatlas", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Master and resources are left to ``spark-submit``."""
    settings = {**RECOMMENDED_CONF, **(conf or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str]) -> SparkSession:
    """Create an isolated session with the current SQL and file system settings, overridden by ``conf``."""
    session = spark.newSession()
    for key, value in {**spark.conf.getAll, **conf}.items():
        if not key.startswith("spark.") or session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured unless running in local mode."""
    context = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or context.getCheckpointDir()
    if shared_dir:
        return shared_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="careatlas-"))
    return context.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a temporary directory under the shared directory. It is deleted when the application exits."""
    scratch_dir = (
        StoragePath(spark, get_shared_dir(spark)) / f"{prefix}-{uuid.uuid4().hex}"
    )
    scratch_dir.create_temporary()
    return scratch_dir.path


def checkpoint_to_shared_dir(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the data survives executor loss."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_dir(spark))
    return rows.checkpoint()


def materialized(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Like ``checkpoint_to_shared_dir``, but writes Parquet to allow column pruning and accurate size estimates."""
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark, 'table')}/rows"
    rows.write.parquet(path, compression=compression)
    return spark.read.schema(rows.schema).parquet(path)


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the executors, once per application, so that Python workers can import it."""
    package_dir = Path(__file__).parent
    archive_name = f"{package_dir.name}-modules.zip"
    with _SHIP_PACKAGE_LOCK:
        # If the package is not a directory, it was loaded from an archive that ``spark-submit`` already distributed.
        if package_dir.is_dir() and not any(
            path.endswith(archive_name) for path in spark.sparkContext.listFiles
        ):
            archive_path = (
                StoragePath(spark, create_scratch_dir(spark, "code")) / archive_name
            )
            archive_path.create(_zip_package(package_dir))
            spark.sparkContext.addPyFile(archive_path.path)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(
        buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
    ) as archive:
        for module in package_dir.rglob("*.py"):
            archive.write(module, module.relative_to(package_dir.parent))
    return buffer.getvalue()


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
