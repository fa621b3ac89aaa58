"""Storage for intermediate results in the checkpoint directory shared by all executors."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from labloom.functions.columns import quoted, text_sql
from labloom.session import is_local_mode

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


def generate_unique_name() -> str:
    """Return a random name that is unique across runs."""
    return uuid.uuid4().hex[:16]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset; it then uses one in the warehouse.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder all executors can reach"
            )
        path = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/labloom-work"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the checkpoint directory so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet files, which are not cleaned up.

    Use this for iterative joins. A checkpoint retains Spark's size estimate, and joins multiply
    estimates. In a loop the estimate soon has millions of digits and query planning stalls,
    whereas files report their actual size.
    """
    path = f"{get_checkpoint_dir(df.sparkSession)}/step_{generate_unique_name()}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Workspace:
    """A scratch database and folder under the checkpoint directory, for a one-off run's outputs."""

    spark: SparkSession
    database: str
    root: str

    @classmethod
    def create(cls, spark: SparkSession, prefix: str) -> "Workspace":
        database = f"{prefix}_{generate_unique_name()}"
        root = f"{get_checkpoint_dir(spark)}/{database}"
        spark.sql(f"CREATE DATABASE {quoted(database)} LOCATION {text_sql(root)}")
        return cls(spark, database, root)

    def table(self, name: str) -> str:
        """Return the qualified name of a table in this workspace."""
        return f"{self.database}.{name}"

    def folder(self, name: str) -> str:
        """Return the path of a folder in this workspace."""
        return f"{self.root}/{name}"

    def view(self, name: str, df: DataFrame) -> str:
        """Register ``df`` as a temporary view and return the view name."""
        view_name = f"{self.database}_{name}"
        df.createOrReplaceTempView(view_name)
        return view_name
