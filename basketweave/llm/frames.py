"""DataFrame helpers for checkpointing operator phases and joining results back to the input."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from basketweave.staging import written

# Composite key of a document in intermediate tables. The variant, a hash of the text,
# distinguishes rows with the same id but different text.
DOCUMENT_KEY = ["doc_id", "variant"]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def variant() -> Column:
    return F.hash("text").alias("variant")


def select_docs_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``variant`` and ``text`` from rows with a non-null id."""
    return docs.where(col("doc_id").isNotNull()).select("doc_id", variant(), "text")


def checkpoint_phase(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage and let Spark clean up its upstream shuffle files.

    Losing an executor then reruns only tasks from the current phase, and local disks hold shuffle
    files for one phase at a time.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    if previous_value == "true":
        return written(df)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return written(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def temp_column_name() -> str:
    """Generate a unique column name that will not collide with input columns."""
    return f"_{uuid.uuid4().hex}"


def record(**fields: Column) -> Column:
    """Build a struct from the named columns."""
    return struct(*(column.alias(name) for name, column in fields.items()))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as columns, overwriting any with the same name."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct_col)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame, results_df: DataFrame, build_output: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results_df`` to ``docs`` and add the struct fields returned by ``build_output``.

    ``results_df`` must have at most one row per document. That row is passed to ``build_output``
    as a struct, which is null for unmatched documents.
    """
    temp_col = temp_column_name()
    joined_df = _join_on_document_key(docs, results_df, temp_col, "left")
    return with_struct_fields(joined_df, build_output(col(temp_col))).drop(temp_col)


def apply_text_transform(
    docs: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the rows and texts produced by ``transform``, with exactly the columns of ``docs``.

    Only ``text`` and ``input_cols`` are exposed to the transform as top-level columns, so its
    outputs cannot overwrite any others.
    """
    passthrough_col = temp_column_name()
    transformed_df = transform(
        docs.select(
            "text", *input_cols, struct("*").dropFields("text").alias(passthrough_col)
        )
    )
    return transformed_df.select(
        *(
            name if name == "text" else col(passthrough_col)[name].alias(name)
            for name in docs.columns
        )
    )


def exclude_documents(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key is not in ``excluded_df``."""
    return _join_on_document_key(
        docs, excluded_df.select(*DOCUMENT_KEY), temp_column_name(), "left_anti"
    )


def shuffled(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join to avoid broadcasting a table that grows with the corpus.

    Spark estimates its size from the Parquet files, which can be far smaller than the decoded rows.
    """
    return df.hint("merge")


def _join_on_document_key(
    docs: DataFrame, right_df: DataFrame, struct_name: str, how: str
) -> DataFrame:
    right = col(struct_name)
    condition = col("doc_id").eqNullSafe(right["doc_id"]) & (
        variant() == right["variant"]
    )
    return docs.join(
        shuffled(right_df.select(struct("*").alias(struct_name))), condition, how
    )
