"""Feature vectors for MLlib, built inside the JVM."""

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, struct, to_json
from pyspark.sql.types import StructType


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector of length ``size`` from ascending ``indices`` and their ``values``.

    Spark has no built-in function to construct a sparse vector, but it can parse one from JSON.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(field.alias(name) for name, field in fields.items())).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector)), schema)["vector"]
