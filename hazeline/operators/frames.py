"""DataFrame helpers for selecting and reshaping columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import NumericType, StructType


def select_existing_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select the ``columns`` that exist in ``df``, in the order given."""
    existing_cols = set(df.columns)
    return df.select(*[f"`{column}`" for column in columns if column in existing_cols])


def get_numeric_columns(df: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the numeric column names. Exclude the keys and target to get a table's feature columns."""
    excluded = set(exclude)
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, NumericType) and f.name not in excluded
    ]


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def content_hash(df: DataFrame) -> Column:
    """Return a deterministic hash of all columns. Maps and variants are cast to string, as Spark cannot hash them."""
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in df.columns]
    needs_cast = ["map<" in dtype or "variant" in dtype for _, dtype in df.dtypes]
    columns = [
        F.col(name).cast("string") if cast else name
        for name, cast in zip(quoted_names, needs_cast, strict=True)
    ]
    return F.xxhash64(*columns)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a one-row generator so that downstream filters do not re-evaluate it."""
    return F.explode(F.array(expr))


def explode_labeled_rows(
    label_col: str, rows: Mapping[str, Mapping[str, Column]]
) -> Column:
    """Return a generator for ``select`` that emits one row per key of ``rows``, with the key in ``label_col``."""
    structs = [
        F.struct(
            F.lit(key).alias(label_col),
            *[value.alias(name) for name, value in fields.items()],
        )
        for key, fields in rows.items()
    ]
    return F.inline(F.array(*structs))


def unpivot_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot to one row per non-null ``value``, with ``column_no`` holding its column's index in ``columns``.

    Grouping the result by ``column_no`` is several times faster than a wide aggregation of a hundred expressions,
    which exceeds Spark's codegen and the JVM's compilation limits.
    """
    cast_exprs = ", ".join(f"double(`{column}`)" for column in columns)
    return df.selectExpr(
        f"posexplode(array({cast_exprs})) AS (column_no, value)"
    ).where("value IS NOT NULL")


def observe_metrics(
    df: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Return ``df`` and an Observation collecting ``metrics`` on its next write. Read them afterwards with ``.get``."""
    observation = Observation()
    return (
        df.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        ),
        observation,
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few local rows. Using Arrow gives Spark size statistics and avoids a Python task."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
