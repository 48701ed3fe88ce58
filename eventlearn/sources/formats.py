"""Text formats the pipeline exchanges: LibSVM, integer lines, probability lines, CSV.

Positional formats (one value per line, a matrix row per line) carry no key,
so writers sort by the row id first, and readers recover each line's 0-based
position from the file it came from, the byte offset of its split and the
order inside the split, numbered with ``row_numbers`` (no single-task sort).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlearn.operators.ordering import row_numbers

try:
    from pyspark.ml.linalg import VectorUDT
except ImportError:  # pragma: no cover - pyspark.ml ships with pyspark
    VectorUDT = None

_VECTOR_STRUCT = "struct<type:tinyint,size:int,indices:array<int>,values:array<double>>"


def sparse_vector(indices: str | Column, values: str | Column, size: int) -> Column:
    """Build an ML sparse vector from 0-based index and value arrays, JVM-side.

    The vector type's storage is a struct; a JSON round trip through a schema
    holding the vector type converts one into the other without Python.
    """
    idx = F.col(indices) if isinstance(indices, str) else indices
    val = F.col(values) if isinstance(values, str) else values
    packed = F.struct(F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(size).alias("size"),
                               idx.alias("indices"), val.alias("values")).alias("v"))
    schema = T.StructType([T.StructField("v", VectorUDT())])
    return F.from_json(F.to_json(packed), schema)["v"]


def vector_arrays(vector: str | Column) -> tuple[Column, Column, Column]:
    """(indices, values, size) arrays of an ML vector column, sparse or dense."""
    v = F.col(vector) if isinstance(vector, str) else vector
    parsed = F.from_json(F.to_json(F.struct(v.alias("v"))), f"struct<v:{_VECTOR_STRUCT}>")["v"]
    dense = parsed["type"] == 1
    all_idx = F.sequence(F.lit(0), F.size(parsed["values"]) - 1)
    indices = F.when(dense, F.when(F.size(parsed["values"]) > 0, all_idx).otherwise(F.array().cast("array<int>"))
                     ).otherwise(parsed["indices"])
    size = F.when(dense, F.size(parsed["values"])).otherwise(parsed["size"])
    return indices, parsed["values"], size


def ordered_lines(df: DataFrame, order_col: str = "row_id") -> DataFrame:
    """Range-sort rows so files and lines follow ``order_col``."""
    return df.orderBy(order_col)


def with_line_positions(df: DataFrame, out: str = "row_id") -> DataFrame:
    """Number the rows of a text-based file scan in file and line order.

    Call on the DataFrame returned by the reader, before any other operator,
    so ``_metadata`` and the scan-order id refer to the files themselves.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("_file"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_scan"))
    return row_numbers(located, ["_file", "_block", "_scan"], out=out).drop("_file", "_block", "_scan")


def write_libsvm(features: DataFrame, path: str, width: int, label_col: str = "label") -> None:
    """Write (row_id, label, indices, values) as LibSVM, 1-based, in row order.

    A null label (an unlabelled row) is written as the placeholder 0.
    """
    rows = features.select(
        "row_id",
        F.coalesce(F.col(label_col).cast("double"), F.lit(0.0)).alias("label"),
        sparse_vector("indices", "values", width).alias("features"))
    ordered_lines(rows).select("label", "features").write.mode("overwrite").format("libsvm").save(path)


def read_libsvm(spark: SparkSession, path: str, width: int) -> DataFrame:
    """Read LibSVM lines back with the declared width: (row_id, label, width, indices, values)."""
    raw = spark.read.format("libsvm").option("numFeatures", str(width)).load(path)
    positioned = with_line_positions(raw)
    indices, values, size = vector_arrays("features")
    return positioned.select("row_id", "label", size.alias("width"), indices.alias("indices"),
                             values.alias("values"))


def write_int_lines(df: DataFrame, column: str, path: str, order_col: str = "row_id") -> None:
    """One integer per line, no header, in ``order_col`` order."""
    ordered_lines(df.select(order_col, F.col(column).cast("bigint").cast("string").alias("value")),
                  order_col).select("value").write.mode("overwrite").text(path)


def read_int_lines(spark: SparkSession, path: str, column: str) -> DataFrame:
    """(row_id, column) from a file of one integer per line."""
    raw = spark.read.text(path)
    return with_line_positions(raw).select("row_id", F.trim("value").cast("bigint").alias(column))


def probability_text(probability: str | Column) -> Column:
    """Comma-separated six-decimal text of a probability array."""
    p = F.col(probability) if isinstance(probability, str) else probability
    return F.array_join(F.transform(p, lambda x: F.format_string("%.6f", x)), ",")


def write_probability_lines(df: DataFrame, path: str, probability_col: str = "probability",
                            order_col: str = "row_id") -> None:
    """One headerless line of six-decimal values per row, in row order."""
    lines = df.select(order_col, probability_text(probability_col).alias("value"))
    ordered_lines(lines, order_col).select("value").write.mode("overwrite").text(path)


def read_probability_lines(spark: SparkSession, path: str) -> DataFrame:
    """(row_id, width, probability) from comma-separated numeric lines."""
    raw = spark.read.text(path)
    parsed = with_line_positions(raw).select(
        "row_id", F.transform(F.split(F.trim("value"), ","), lambda x: x.cast("double")).alias("probability"))
    return parsed.select("row_id", F.size("probability").alias("width"), "probability")


def align_by_position(left: DataFrame, right: DataFrame, what: str = "inputs") -> DataFrame:
    """Join two positional tables on ``row_id`` after checking equal row counts.

    Positional files have no key; a different line count means they were not
    written for the same rows, and pairing them would silently mislabel rows.
    """
    n_left, n_right = left.count(), right.count()
    if n_left != n_right:
        raise ValueError(f"{what}: {n_left} rows against {n_right}; refusing to pair by position")
    return left.join(right, "row_id")


def write_csv_with_header(df: DataFrame, path: str, order_col: str = "row_id", gzip: bool = False) -> None:
    """CSV with a header line, rows in ``order_col`` order; optionally gzip-compressed."""
    writer = ordered_lines(df, order_col).drop(order_col).write.mode("overwrite").option("header", "true")
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.csv(path)
