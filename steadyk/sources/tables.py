"""Schemas and I/O for the Parquet tables in a data directory, stored as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from steadyk.sources.files import Location

SCHEMAS = {
    "points": "point_id bigint, study_id bigint, features array<double>",
    "point_lines": "line_id bigint, file_name string, line_text string",
    "point_feed": (
        "feed_id bigint, point_id bigint, is_delete boolean, features array<double>, "
        "measured_at timestamp, arrived_at timestamp"
    ),
    "wide_points": "wide_id bigint, features array<float>",
    "studies": (
        "study_id bigint, k_values string, sample_size int, converge_dist double, n_resamples int"
    ),
    "samples": "study_id bigint, h int, draw_no int, point_id bigint",
    "memberships": (
        "study_id bigint, k int, h int, point_id bigint, cluster_no int, logged_at timestamp"
    ),
    "centroids": "k int, h int, cluster_no int, centroid array<double>",
    "codebook": "code_id bigint, centroid array<double>",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "lineitem": "l_quantity double, l_extendedprice double, l_discount double, l_tax double",
}
SCHEMAS["large_memberships"] = SCHEMAS["memberships"]
SCHEMAS["shifting_feed"] = SCHEMAS["point_feed"]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_output(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the ``schema`` columns of a job's append-only output; empty if it does not exist yet."""
    empty_df = spark.createDataFrame([], schema).limit(0)
    if not Location(spark, path).exists():
        return empty_df
    return spark.read.schema(schema).parquet(path).select(empty_df.columns)


def write_table(
    df: DataFrame, path: str, partition_by: tuple[str, ...] = ()
) -> DataFrame:
    """Write a Parquet table, overwriting any existing data, and read it back.

    Each task writes its own file to each partition directory, so a skewed partition value is
    still written in parallel by all tasks.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
