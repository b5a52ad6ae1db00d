"""Read and write fixed-schema JSON reports, and parse the free-form metric files of training runs."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docktide.functions.text import source_file_path
from docktide.storage import replacing_writer

METRICS_FILE = "metrics.json"
# JSON paths at which a training report may store a test metric, in order of precedence.
METRIC_PATHS = ("test_{}", "test.{}", "model_metrics.{}", "{}")
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def write_reports(reports: DataFrame, path: str, key: str | None = None) -> DataFrame:
    """Write one JSON object per row, overwriting existing output, and read the rows back.

    If ``key`` is given, the output is partitioned by that column.
    """
    writer = replacing_writer(reports, path)
    (writer.partitionBy(key) if key else writer).json(path, ignoreNullFields=False)
    return read_reports(reports.sparkSession, path, reports.schema)


def read_reports(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read all reports under ``path`` with the given schema."""
    return spark.read.schema(schema).json(path).select(*schema.names)


def read_metric_files(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Read the metrics file of each run directory directly under ``runs_dir`` as ``(run_id, family, report)``."""
    return spark.read.text(f"{runs_dir}/*/{METRICS_FILE}", wholetext=True).select(
        F.element_at(F.split(source_file_path(), "/"), -2).alias("run_id"),
        F.get_json_object("value", "$.family").alias("family"),
        F.col("value").alias("report"),
    )


def parse_test_metrics(reports: DataFrame) -> DataFrame:
    """Replace the ``report`` column with a status and the test MAE and RMSE, parsed from any supported format."""
    document = F.col("document")
    parsed = reports.withColumn("document", _json_object_or_null(F.col("report")))
    parsed = parsed.withColumns(
        {f"test_{name}": _extract_metric(document, name) for name in ("mae", "rmse")}
    )
    status = (
        F.when(document.isNull(), "unreadable")
        .when(F.col("test_mae").isNull(), "no_metrics")
        .otherwise("ok")
    )
    return parsed.select(
        *reports.drop("report").columns, status.alias("status"), "test_mae", "test_rmse"
    )


def _json_object_or_null(text: Column) -> Column:
    """Return the text if it is exactly one JSON object, otherwise null. Duplicate keys are allowed.

    Spark's parser stops after the first value, so the text is wrapped in an array and followed by a sentinel. This is
    the second element only if there is no trailing content. It contains the text's own hash, so it cannot be spoofed.
    """
    digest = F.sha2(text, 256)
    wrapped = F.concat(F.lit("["), text, F.lit(', {"end": "'), digest, F.lit('"}]'))
    elements = F.from_json(wrapped, "array<struct<end: string>>", STRICT_JSON_OPTIONS)
    return F.when(text.rlike(r"^\s*\{") & (F.get(elements, 1).end == digest), text)


def _extract_metric(document: Column, metric: str) -> Column:
    candidates = []
    for keys in (path.format(metric).split(".") for path in METRIC_PATHS):
        schema = reduce(
            lambda inner_type, key: f"struct<{key}: {inner_type}>",
            reversed(keys),
            "double",
        )
        candidates.append(
            reduce(
                operator.getitem,
                keys,
                F.from_json(document, schema, STRICT_JSON_OPTIONS),
            )
        )
    return F.coalesce(*candidates)
