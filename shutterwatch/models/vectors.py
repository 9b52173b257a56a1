"""Conversions between Spark SQL columns and MLlib vectors."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from shutterwatch.session import new_scratch_dir, get_shuffle_partitions

_SPARSE_VECTOR_TYPE = 0
# Solvers exchange per-partition statistics on every pass, so overhead dominates for smaller partitions.
_MIN_PARTITION_ROWS = 25_000


def sparse_vector_struct(size: int, indices: Column, values: Column) -> Column:
    """Build MLlib's struct representation of a sparse vector. ``indices`` must be in ascending order."""
    schema = (
        "struct<type: tinyint, size: int, indices: array<int>, values: array<double>>"
    )
    return F.struct(F.lit(_SPARSE_VECTOR_TYPE), F.lit(size), indices, values).cast(
        schema
    )


def offset_indices(indices: Column | str, offset: int) -> Column:
    """Add ``offset`` to a feature group's indices to get their positions in the full vector."""
    return F.transform(indices, lambda index: index + offset)


def solver_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Return the number of partitions to use when training on ``n_rows`` examples."""
    return min(math.ceil(n_rows / _MIN_PARTITION_ROWS), get_shuffle_partitions(spark))


def materialize_as_vectors(df: DataFrame, column: str) -> DataFrame:
    """Write ``df`` to shared scratch storage and read its :func:`sparse_vector_struct` column back as vectors.

    Spark has no built-in function to construct a sparse vector, and this round trip avoids a Python UDF.
    """
    scratch_dir = new_scratch_dir(df.sparkSession)
    df.write.parquet(scratch_dir)
    schema = StructType([*df.drop(column).schema, StructField(column, VectorUDT())])
    return df.sparkSession.read.schema(schema).parquet(scratch_dir)


def positive_probability() -> Column:
    """Return the class 1 probability from a classifier's output, or 0 if that class was absent in training."""
    return F.coalesce(F.get(vector_to_array(F.col("probability")), 1), F.lit(0.0))
