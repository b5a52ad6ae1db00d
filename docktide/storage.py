"""Read and write intermediate tables and small files on shared cluster storage."""

import json
import re
import tempfile
import uuid
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from docktide.session import MAX_BROADCAST_BYTES_KEY, get_size_limit

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
VARIABLE_SIZE_TYPES = ("string", "binary", "array", "map", "struct")
BYTES_PER_FIELD = 16
# Matches the entries that a completed or interrupted write leaves in a table directory.
TABLE_ENTRY_PATTERN = re.compile(
    r"part-\d+-.+|\w+=.*|_SUCCESS|_temporary|_stations|\.spark-staging-.+|\..+\.crc"
)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may fall back to a temporary one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="docktide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/docktide-{spark.sparkContext.applicationId}/{uuid.uuid4().hex}"


def replacing_writer(
    table: DataFrame, path: str, whole_table: bool = True
) -> DataFrameWriter:
    """Return an overwrite-mode writer, using dynamic partition overwrite if ``whole_table`` is false.

    Raises ``FileExistsError`` if ``path`` contains anything but table output, to prevent data loss from a mistyped path.
    """
    file_system, hadoop_path = _resolve_filesystem(table.sparkSession, path)
    for entry in (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else ()
    ):
        name = entry.getPath().getName()
        if not TABLE_ENTRY_PATTERN.fullmatch(name):
            raise FileExistsError(
                f"Will not replace {path}: {name} is not part of a stored table"
            )
    return table.write.mode("overwrite").option(
        "partitionOverwriteMode", "static" if whole_table else "dynamic"
    )


def write_table(table: DataFrame, path: str) -> DataFrame:
    """Write a table as Parquet, overwriting existing output, and read it back."""
    replacing_writer(table, path).parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def materialize(table: DataFrame) -> DataFrame:
    """Write a table to scratch storage and read it back to avoid recomputation. The copy survives executor loss."""
    return write_table(table, new_scratch_path(table.sparkSession))


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table's measured size is within the session's broadcast threshold."""
    variable_size_cols = [
        F.col(name).cast("string")
        for name, dtype in table.dtypes
        if dtype.startswith(VARIABLE_SIZE_TYPES)
    ]
    row_bytes = F.octet_length(
        F.concat_ws("", *variable_size_cols)
    ) + BYTES_PER_FIELD * len(table.columns)
    total_bytes = table.agg(F.sum(row_bytes)).first()[0] or 0
    return total_bytes <= get_size_limit(table.sparkSession, MAX_BROADCAST_BYTES_KEY)


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if it is within the broadcast threshold.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(table) if fits_broadcast(table) else table


def materialize_lookup_table(table: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, and broadcast it if its measured size allows."""
    return broadcast_if_small(materialize(table))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.exists(hadoop_path)


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that it resolves identically on every node."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the files and directories that match a glob pattern."""
    file_system, hadoop_path = _resolve_filesystem(spark, pattern)
    return [
        entry.getPath().toString()
        for entry in file_system.globStatus(hadoop_path) or ()
    ]


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a small document, such as a run's metrics, to a single JSON file."""
    content = json.dumps(document, indent=2, default=str).encode()
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    stream = file_system.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> Any | None:
    """Read a document written by ``write_json``, or return None if the file is missing or truncated."""
    file_system, hadoop_path = _resolve_filesystem(spark, path)
    if not file_system.exists(hadoop_path):
        return None
    stream = file_system.open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return None
    finally:
        stream.close()


def read_state(spark: SparkSession, state_dir: str) -> dict[str, Any]:
    """Return the latest committed state, including its 1-based ``version``, or an empty dict if there is none."""
    snapshots = (
        read_json(spark, f"{state_dir}/state-{slot}.json") for slot in range(2)
    )
    return max(filter(None, snapshots), key=lambda state: state["version"], default={})


def commit_state(
    spark: SparkSession, state_dir: str, current_state: dict[str, Any], **updates: Any
) -> None:
    """Atomically update a small state. Versions alternate between two files, so a failed write preserves the last one."""
    version = current_state.get("version", 0) + 1
    write_json(
        spark,
        f"{state_dir}/state-{version % 2}.json",
        current_state | updates | {"version": version},
    )


def _resolve_filesystem(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path``, which support every URI scheme that Spark can read."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
