"""Read and write the Parquet tables in a data directory using explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "purchases": (
        "invoice_id string, product_id string, description string, quantity bigint, sold_at timestamp_ntz, "
        "unit_price double, customer_id string, country string, loaded_at timestamp_ntz"
    ),
    "purchase_log": "line_id bigint, file_name string, line string",
    "pickups": (
        "point_id bigint, fleet_id bigint, features array<double>, weight int, "
        "seen_at timestamp_ntz, loaded_at timestamp_ntz"
    ),
    "sites": "site_id bigint, features array<double>",
    "center_plans": "center_id bigint, plan_name string, features array<double>",
    "vector_lines": "line_id bigint, line string",
    "point_files": "line_id bigint, file_name string, line string",
    "point_sets": "point_id bigint, set_id bigint, features array<double>, weight int",
    "run_requests": "request_id bigint, job_name string, arguments array<string>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table declared in ``SCHEMAS``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, bytes_per_batch: int = 64 * 2**30
) -> DataFrame:
    """Read a table declared in ``SCHEMAS`` as a file stream with size-limited micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", bytes_per_batch
    )
    # The streaming file source rejects a single-file path but accepts a glob matching only that file.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def write_table(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Write a new Parquet table and read it back to avoid recomputation."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
