"""Input loaders and settings shared by the queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from steadyk.functions.lloyd import StoppingCriteria
from steadyk.operators.centres import Centres
from steadyk.operators.points import usable
from steadyk.sources.tables import read_table

# Vector dimensions of instrument readings, wide points (long profiles) and embeddings.
DIM = 8
WIDE_DIM = 256
EMBEDDING_DIM = 64

DEFAULT_STOP_RULE = StoppingCriteria(converge_dist=0.01, max_passes=20)
EMBEDDING_STOP_RULE = StoppingCriteria(converge_dist=0.001, max_passes=20)

# Values of K to fit on the stored resamples.
STORED_KS = (2, 3, 4)

STUDY_KEYS = ["study_id"]

# Grouping keys: logged runs are aggregated into one consensus matrix per study and K.
MATRIX_KEYS = ["study_id", "k"]


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the points that have a valid feature vector."""
    return usable(read_table(spark, data_dir, "points"), DIM)


def wide_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid wide points, with ``wide_id`` renamed to ``point_id``."""
    wide_df = read_table(spark, data_dir, "wide_points")
    return usable(wide_df.withColumnRenamed("wide_id", "point_id"), WIDE_DIM)


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid embeddings as points, each with its class ``label``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return usable(embeddings_df.toDF("point_id", "features", "label"), EMBEDDING_DIM)


def load_centre_sets(spark: SparkSession, data_dir: str) -> Centres:
    """Load all analyst-provided centre sets, keyed by ``k`` and ``h``."""
    return Centres(read_table(spark, data_dir, "centroids"), DIM, ["k", "h"])


def centre_set(spark: SparkSession, data_dir: str, k: int = 6, h: int = 0) -> Centres:
    """Load one centre set, defaulting to the production set."""
    centroids_df = read_table(spark, data_dir, "centroids").filter(
        f"k = {k} AND h = {h}"
    )
    return Centres(centroids_df.select("cluster_no", "centroid"), DIM)


def codebook(spark: SparkSession, data_dir: str) -> Centres:
    """Load the codebook as one large centre set, with ``code_id`` as the cluster number."""
    codebook_df = read_table(spark, data_dir, "codebook")
    return Centres(codebook_df.withColumnRenamed("code_id", "cluster_no"), DIM)


def load_logged_labels(
    spark: SparkSession, data_dir: str, table_name: str = "memberships"
) -> DataFrame:
    """Load the logged rows that have a non-null label, without deduplicating."""
    return read_table(spark, data_dir, table_name).filter("cluster_no IS NOT NULL")


def load_distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the logged labels, deduplicated to one row per run and labelled point."""
    return load_logged_labels(spark, data_dir).drop("logged_at").distinct()


def by_coordinate(centres: DataFrame, *columns: str) -> DataFrame:
    """Explode ``centroid`` into (``dim``, ``coord``) rows and select ``columns``."""
    return centres.select("*", F.posexplode("centroid").alias("dim", "coord")).select(
        *columns
    )
