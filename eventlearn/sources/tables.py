"""Raw input tables with declared schemas.

Each table is read by column name.  A declared column that is missing or has
another type fails the job before any row is produced, so a changed upstream
export cannot silently shift columns.  Tables whose row order carries meaning
(the splits, the phone table and the output template) can be read with their
stored position: file, then row index inside the file, turned into a gapless
0-based number without sorting the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Declared columns of the eight raw inputs, in the order the files carry them.
SCHEMAS: dict[str, T.StructType] = {
    "gender_age_train": T.StructType([
        T.StructField("device_id", T.LongType()),
        T.StructField("gender", T.StringType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("group", T.StringType()),
    ]),
    "gender_age_test": T.StructType([
        T.StructField("device_id", T.LongType()),
    ]),
    "sample_submission": None,  # device_id, then one DOUBLE per class; classes come from the file
    "phone_brand_device_model": T.StructType([
        T.StructField("device_id", T.LongType()),
        T.StructField("phone_brand", T.StringType()),
        T.StructField("device_model", T.StringType()),
    ]),
    "device_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("device_id", T.LongType()),
        T.StructField("timestamp", T.TimestampNTZType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("latitude", T.DoubleType()),
    ]),
    "app_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("app_id", T.LongType()),
        T.StructField("is_installed", T.IntegerType()),
        T.StructField("is_active", T.IntegerType()),
    ]),
    "app_labels": T.StructType([
        T.StructField("app_id", T.LongType()),
        T.StructField("label_id", T.LongType()),
    ]),
    "label_categories": T.StructType([
        T.StructField("label_id", T.LongType()),
        T.StructField("category", T.StringType()),
    ]),
}

RAW_TABLES = list(SCHEMAS)

# Timestamps written without a zone may surface as either timestamp type; both
# hold the same wall-clock value, so one is accepted for the other.
_COMPATIBLE = {
    (T.TimestampNTZType(), T.TimestampType()),
}


class SchemaMismatch(ValueError):
    """A declared column is missing from an input or has another type."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def _check_and_select(df: DataFrame, name: str, schema: T.StructType, extra: list[str]) -> DataFrame:
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{name}: declared column {field.name!r} is missing")
        got = actual[field.name]
        if got != field.dataType:
            if (field.dataType, got) not in _COMPATIBLE:
                raise SchemaMismatch(
                    f"{name}: column {field.name!r} is {got.simpleString()}, "
                    f"declared {field.dataType.simpleString()}")
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.col(field.name))
    return df.select(*cols, *extra)


def template_schema(df: DataFrame) -> T.StructType:
    """The template's declared shape: device_id BIGINT, then DOUBLE class columns."""
    fields = df.schema.fields
    if not fields or fields[0].name != "device_id":
        raise SchemaMismatch("sample_submission: first column must be device_id")
    declared = [T.StructField("device_id", T.LongType())]
    for f in fields[1:]:
        declared.append(T.StructField(f.name, T.DoubleType()))
    return T.StructType(declared)


def read_table(spark: SparkSession, data_dir: str, name: str, with_position: bool = False,
               position_col: str = "position") -> DataFrame:
    """Read one raw input by name with its declared schema.

    With ``with_position`` the result carries ``position``: the row's 0-based
    place in the table's stored order (files by name, then row index in file).
    """
    path = table_path(data_dir, name)
    raw = spark.read.parquet(path)
    schema = SCHEMAS[name] if SCHEMAS[name] is not None else template_schema(raw)
    if not with_position:
        return _check_and_select(raw, name, schema, [])
    meta = [F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row")]
    located = _check_and_select(raw, name, schema, meta)
    return attach_stored_position(located, position_col)


def read_files(spark: SparkSession, name: str, files: list[str]) -> DataFrame:
    """Some files of a raw input with its declared schema."""
    return _check_and_select(spark.read.parquet(*files), name, SCHEMAS[name], [])


def attach_stored_position(located: DataFrame, position_col: str) -> DataFrame:
    """Turn (``_file``, ``_row``) into a gapless stored position.

    Only one row per input file is counted and numbered; every data row then
    gets ``offset(file) + row index``.  No sort or single-task window touches
    the data rows, and the result does not depend on how files are split.
    """
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select("_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    joined = located.join(offsets, "_file")
    return joined.withColumn(position_col, (F.col("_offset") + F.col("_row")).cast("bigint")).drop(
        "_file", "_row", "_offset")


def class_columns(template: DataFrame) -> list[str]:
    """The template's class column names, in file order."""
    return [c for c in template.columns if c not in ("device_id", "position", "row_id")]


class Tables:
    """Lazy access to the raw inputs of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._cache: dict[tuple[str, bool], DataFrame] = {}

    def get(self, name: str, with_position: bool = False) -> DataFrame:
        key = (name, with_position)
        if key not in self._cache:
            self._cache[key] = read_table(self.spark, self.data_dir, name, with_position)
        return self._cache[key]

    @property
    def train(self) -> DataFrame:
        return self.get("gender_age_train")

    @property
    def test(self) -> DataFrame:
        return self.get("gender_age_test")

    @property
    def template(self) -> DataFrame:
        return self.get("sample_submission")

    @property
    def phone(self) -> DataFrame:
        return self.get("phone_brand_device_model")

    @property
    def events(self) -> DataFrame:
        return self.get("device_events")

    @property
    def app_events(self) -> DataFrame:
        return self.get("app_events")

    @property
    def app_labels(self) -> DataFrame:
        return self.get("app_labels")

    @property
    def label_categories(self) -> DataFrame:
        return self.get("label_categories")
