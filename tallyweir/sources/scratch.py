"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a DataFrame truncates its lineage, survives executor loss, and enables column pruning
in later steps.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyweir.sources import files

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
BROADCAST_THRESHOLD_BYTES = 4 << 20

_COMPRESSION = "zstd"

Arguments = ParamSpec("Arguments")
Result = TypeVar("Result")

_application_dirs: dict[tuple[str, str], str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tallyweir-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def _get_application_dir(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _application_dirs:
        _application_dirs[cache_key] = files.create_temp_dir(
            spark, checkpoint_dir, "tallyweir"
        )
    return _application_dirs[cache_key]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that lives until the enclosing scope, or else the application, ends."""
    return f"{_scope_dir.get() or _get_application_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables this thread creates in the block on exit, so long runs do not accumulate them."""
    with files.temporary_folder(
        spark, _get_application_dir(spark), "scope"
    ) as scope_dir:
        token = _scope_dir.set(scope_dir)
        try:
            yield
        finally:
            _scope_dir.reset(token)


def frees_scratch(job: Callable[Arguments, Result]) -> Callable[Arguments, Result]:
    """Decorate a job to run in a ``scratch_scope``. Its result must be stored outside that scope."""

    @wraps(job)
    def wrapper(*args: Arguments.args, **kwargs: Arguments.kwargs) -> Result:
        with scratch_scope(SparkSession.active()):
            return job(*args, **kwargs)

    return wrapper


def materialize(
    df: DataFrame, prefix: str, reader_session: SparkSession | None = None
) -> DataFrame:
    """Write ``df`` to scratch storage and read it back, using ``reader_session`` if given."""
    spark = reader_session or df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, compression=_COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)


def materialize_lookup(df: DataFrame, prefix: str) -> DataFrame:
    """Materialize the lookup side of a join, adding a broadcast hint if its size on disk is within the threshold."""
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path, compression=_COMPRESSION)
    lookup_df = spark.read.schema(df.schema).parquet(path)
    return (
        F.broadcast(lookup_df)
        if files.get_size_in_bytes(spark, path) <= BROADCAST_THRESHOLD_BYTES
        else lookup_df
    )


def materialize_with_cleanup(
    spark: SparkSession, prefix: str, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate scratch tables it created."""
    path = new_scratch_path(spark, prefix)
    with scratch_scope(spark):
        df = build_df()
        df.write.parquet(path, compression=_COMPRESSION)
    return spark.read.schema(df.schema).parquet(path)
