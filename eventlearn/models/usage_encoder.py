"""A Spark ML estimator that codes phones and app usage of devices as sparse vectors.

The input has one row per device: ``phone_brand``, ``device_model`` and ``apps``, an array of structs of
``app_id``, ``n`` (its usage rows) and ``labels`` (the app's label ids, one per mapping row).  Fitting numbers
all values that occur: brands, models, apps and labels, each kind in natural order.  The numbers are the
positions of the vector.  A device has 1.0 at its brand and model, and log2(1 + n) at its apps and labels.

The labels of each app are learned too, so encoding a device needs its app ids only.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import (DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter,
                             MLReadable, MLReader, MLWritable, MLWriter)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlearn.functions.scalar import log_count
from eventlearn.operators.coding import ERROR, SKIP, check_unknown, known_or_fail
from eventlearn.operators.ordering import row_numbers
from eventlearn.session import fresh_work_path
from eventlearn.sources.formats import sparse_vector

KINDS = ("phone_brand", "device_model", "app_id", "label_id")
APP, LABEL = 2, 3


class _EncoderParams(HasOutputCol):
    idCols = Param(Params._dummy(), "idCols", "columns that name a row", TypeConverters.toListString)
    unknown = Param(Params._dummy(), "unknown", "what a value without a code does: 'error' or 'skip'", TypeConverters.toString)

    def _defaults(self) -> None:
        self._setDefault(idCols=["device_id"], unknown=ERROR, outputCol="features")


def _entries(*fields: str) -> F.Column:
    """An array of the values of a row: kind, number (app) or text (phone), and ``fields`` of the app."""
    phone = [F.struct(F.lit(kind).alias("kind"), F.lit(None).cast("long").alias("number"), F.col(KINDS[kind]).alias("text"),
                      *[(F.lit(1).cast("long") if f == "n" else F.lit(None).cast("array<long>")).alias(f) for f in fields])
             for kind in range(APP)]
    app = lambda a: F.struct(F.lit(APP).alias("kind"), a["app_id"].alias("number"), F.lit(None).cast("string").alias("text"),
                             *[a[f].alias(f) for f in fields])
    return F.concat(F.array(*phone), F.coalesce(F.transform("apps", app), F.array()))


class UsageEncoder(Estimator, _EncoderParams, DefaultParamsReadable, DefaultParamsWritable):
    """Learns the positions of brands, models, apps and labels.

    ``idCols`` name a row of the data to encode and aren't needed for fitting.  ``unknown`` is handed on to the model.
    """

    def __init__(self, idCols: list[str] | None = None, unknown: str = ERROR, outputCol: str = "features"):
        super().__init__()
        self._defaults()
        self._set(unknown=check_unknown(unknown), outputCol=outputCol, **({"idCols": idCols} if idCols else {}))

    def _fit(self, dataset: DataFrame) -> UsageEncoderModel:
        spark = dataset.sparkSession
        found = (dataset.select(F.explode(_entries("labels")).alias("x")).select("x.*")
                 .where("number is not null or text is not null")
                 .groupBy("kind", "number", "text").agg(F.max("labels").alias("labels")))
        label = lambda l: F.struct(F.lit(LABEL).alias("kind"), l.alias("number"), F.lit(None).cast("string").alias("text"),
                                   F.lit(None).cast("array<long>").alias("labels"))
        own = F.array(F.struct("kind", "number", "text", "labels"))
        values = (found.select(F.explode(F.concat(own, F.coalesce(F.transform("labels", label), F.array()))).alias("x"))
                  .select("x.*").groupBy("kind", "number", "text").agg(F.max("labels").alias("labels")))
        # one numbering for all kinds: a value's number is its place in the vector
        numbered = row_numbers(values, ["kind", "number", "text"], out="place").withColumn("place", F.col("place").cast("int"))
        labels = numbered.where(F.col("kind") == LABEL).select("number", F.col("place").alias("label"))
        by_app = (numbered.where(F.col("kind") == APP).select(F.col("place").alias("app"), F.explode("labels").alias("number"))
                  .join(labels, "number").groupBy("app").agg(F.sort_array(F.collect_list("label")).alias("labels")))
        codes = (numbered.drop("labels").join(by_app, F.col("place") == F.col("app"), "left")
                 .select("kind", F.coalesce("text", F.col("number").cast("string")).alias("value"), "place", "labels"))
        path = fresh_work_path(spark, "encoder")
        codes.write.parquet(path)
        return self._copyValues(UsageEncoderModel(spark.read.parquet(path)))


class UsageEncoderModel(Model, _EncoderParams, MLWritable, MLReadable):
    """The fitted encoding: ``codes`` has each value's ``kind``, ``value``, ``place`` and, for apps, places of ``labels``."""

    def __init__(self, codes: DataFrame):
        super().__init__()
        self._defaults()
        self.codes = codes
        widths = {r["kind"]: r["n"] for r in codes.groupBy("kind").agg(F.count(F.lit(1)).alias("n")).collect()}
        #: Number of places by kind of value, in the order of the vector.
        self.widths = {name: widths.get(kind, 0) for kind, name in enumerate(KINDS)}

    @property
    def width(self) -> int:
        return sum(self.widths.values())

    def encoded(self, dataset: DataFrame) -> DataFrame:
        """``dataset`` with sorted ``indices``, their ``values``, and how many distinct ``unknown`` values a row has.

        A row without phone and apps, or without id, has empty arrays.  An unknown app adds nothing to the labels.
        """
        ids = self.getOrDefault("idCols")
        entries = (dataset.select(*ids, F.explode(_entries("n")).alias("x")).select(*ids, "x.*")
                   .where("number is not null or text is not null")
                   .select(*ids, "kind", F.coalesce("text", F.col("number").cast("string")).alias("value"), "n"))
        found = entries.join(self.codes, ["kind", "value"], "left")
        place = F.col("place")
        if self.getOrDefault("unknown") == ERROR:
            place = known_or_fail(place, F.element_at(F.array(*map(F.lit, KINDS)), F.col("kind") + 1), F.col("value"))
        own = F.struct(place.alias("place"), F.when(place.isNull(), 1).otherwise(F.col("n")).cast("long").alias("n"))
        label = lambda l: F.struct(l.alias("place"), F.lit(1).cast("long").alias("n"))
        counts = (found.select(*ids, F.explode(F.concat(F.array(own), F.coalesce(F.transform("labels", label), F.array()))).alias("x"))
                  # a row's places are added up and collected where they are, without another shuffle
                  .repartition(*ids).groupBy(*ids, "x.place").agg(F.sum("x.n").alias("n")))
        vectors = counts.groupBy(*ids).agg(
            F.sort_array(F.collect_list(F.when(F.col("place").isNotNull(), F.struct("place", log_count("n").alias("value"))))).alias("_entries"),
            F.max(F.when(F.col("place").isNull(), F.col("n"))).alias("unknown"))
        return dataset.join(vectors, ids, "left").withColumns({
            "indices": F.coalesce(F.col("_entries.place"), F.array().cast("array<int>")),
            "values": F.coalesce(F.col("_entries.value"), F.array().cast("array<double>")),
            "unknown": F.coalesce("unknown", F.lit(0).cast("long"))}).drop("_entries")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vector = sparse_vector("indices", "values", self.width).alias(self.getOutputCol())
        return self.encoded(dataset).select(*dataset.columns, vector)

    def write(self) -> MLWriter:
        return _ModelWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ModelReader()


class _ModelWriter(MLWriter):
    def __init__(self, model: UsageEncoderModel):
        super().__init__()
        self.model = model

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.model, path, self.sparkSession)
        self.model.codes.write.parquet(f"{path}/codes")


class _ModelReader(MLReader):
    def load(self, path: str) -> UsageEncoderModel:
        spark: SparkSession = self.sparkSession
        metadata = DefaultParamsReader.loadMetadata(path, spark)
        model = UsageEncoderModel(spark.read.parquet(f"{path}/codes"))
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model


def skipping_unknown(model: UsageEncoderModel) -> UsageEncoderModel:
    """The same encoding, but unknown values are left out and counted instead of failing the job."""
    return model.copy({model.unknown: SKIP})
