"""A fraud model that is fitted once, stored with its encodings, and scores transactions as they arrive.

``fit_scorer`` learns from labelled transactions: the smoothed fraud rate of every category, and an MLlib pipeline of
scaled numbers, these rates and a random forest.  Both are stored in one folder, and scoring needs nothing else.
The score of a transaction depends on its own values and the stored fit only, so neither order nor batches matter.

Arrivals are read as a file stream with saved progress.  A batch's new transactions are scored and appended
by :func:`~riskframe.streaming.ingest.merge_batch`, which adds nothing when a batch is replayed after a stop.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import MaxAbsScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.scalars import uniform_hash
from riskframe.operators.columns import melt
from riskframe.operators.dictionaries import look_up, small_features
from riskframe.session import output_dir, reliable_checkpoint
from riskframe.sources import tables as tb
from riskframe.streaming.ingest import MOST_FILES, arriving_files, merge_batch

ID, LABEL, SPLIT = tb.ID, tb.LABEL, tb.SPLIT
NUMBERS = (tb.AMOUNT, "dist1", *tb.numbered("C", 1, 14), *tb.numbered("D", 1, 15), *tb.numbered("V", 1, 40))
CATEGORIES = (tb.PRODUCT, *tb.numbered("card", 1, 6), "addr1", "P_emaildomain", "R_emaildomain", *tb.numbered("M", 1, 9))
IDENTITY = ("id_30", "id_31", "id_33", "DeviceType", "DeviceInfo")
#: Rows of average fraud rate that every category starts with, and parts in which a fit encodes its own rows.
SMOOTHING, PARTS = 10.0, 3
MISSING = -999.0
#: The start of May 2018 in seconds after the start of December 2017.
FITTED_BEFORE = 13_046_400


@dataclass
class FraudRates:
    """Smoothed fraud rates per ``feature`` and ``value``; a NULL value holds the overall rate, for anything unseen."""

    table: DataFrame
    small: dict[str, dict[str | None, tuple[float]]]
    overall: float

    @classmethod
    def read(cls, table: DataFrame) -> FraudRates:
        """Keeps the dictionaries of features with few values at hand; ``table`` must be stored."""
        few = small_features(dict(map(tuple, table.groupBy("feature").count().collect())))
        overall = table.where("value IS NULL").first()["rate"]
        small: dict[str, dict] = {}
        for feature, value, rate in table.where(F.col("feature").isin(*few)).collect():
            small.setdefault(feature, {})[value] = (rate,)
        return cls(table, small, overall)

    def apply(self, df: DataFrame, features: Sequence[str]) -> DataFrame:
        """Adds ``<feature>_rate``."""
        out = look_up(df, {c: self.small[c] for c in features if c in self.small}, ["rate"], ["double"])
        for c in features:
            if c not in self.small:
                rates = self.table.where((F.col("feature") == c) & F.col("value").isNotNull())
                rates = rates.select(F.col("value").alias("_rf_value"), F.col("rate").alias(f"{c}_rate"))
                out = out.join(rates, F.col(c).cast("string") == F.col("_rf_value"), "left").drop("_rf_value")
                out = out.withColumn(f"{c}_rate", F.coalesce(f"{c}_rate", F.lit(self.overall)))
        return out


def fit_rates(rows: DataFrame, features: Sequence[str], path: str) -> FraudRates:
    """Stores the fraud rates of ``rows`` under ``path``: (frauds + 10 · overall rate) ÷ (rows + 10) per value."""
    overall = rows.agg(F.avg(LABEL)).first()[0] or 0.0
    long = melt(rows.select(LABEL, *[F.col(c).cast("string").alias(c) for c in features]), [LABEL], features)
    rate = (F.sum(LABEL) + SMOOTHING * overall) / (F.count(F.lit(1)) + SMOOTHING)
    table = long.where("value IS NOT NULL").groupBy("feature", "value").agg(rate.alias("rate"))
    unseen = rows.sparkSession.createDataFrame([(c, None, overall) for c in features], "feature string, value string, rate double")
    table.unionByName(unseen).write.parquet(path)
    return FraudRates.read(rows.sparkSession.read.parquet(path))


def _number(c: str) -> Column:
    x = F.col(c).cast("double")
    return F.when(F.abs(x) < float("inf"), x).otherwise(MISSING).alias(c)


@dataclass
class FraudScorer:
    """What a stored fit holds; without a model every score is the overall fraud rate."""

    rates: FraudRates
    model: PipelineModel | None
    numbers: Sequence[str]
    categories: Sequence[str]

    def score(self, df: DataFrame, keep: Sequence[str]) -> DataFrame:
        """``keep``, the fraud ``probability`` and ``prediction``, which is 1 from one half on."""
        if self.model is None:
            out = df.select(*keep, F.lit(self.rates.overall).alias("probability"))
        else:
            rows = self.rates.apply(df, self.categories).select(*keep, *map(_number, self.numbers), *[f"{c}_rate" for c in self.categories])
            out = self.model.transform(rows).select(*keep, vector_to_array("probability")[1].alias("probability"))
        return out.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))


def fit_scorer(train: DataFrame, path: str, numbers: Sequence[str] = NUMBERS, categories: Sequence[str] = CATEGORIES + IDENTITY) -> None:
    """Fits on labelled ``train`` and stores rates and model under ``path``, to be read by :func:`load_scorer`.

    The model must not see rates that a row's own label went into: each third of the rows is encoded with the rates of
    the others.  Frauds weigh as much as all other rows together.  With a single class there is no model to learn.
    """
    spark = train.sparkSession
    rows = train.select(ID, LABEL, *numbers, *categories).withColumn("_rf_part", F.floor(uniform_hash(11, ID) * PARTS))
    rows = reliable_checkpoint(rows)
    fit_rates(rows, categories, f"{path}/rates")
    frauds, others = rows.agg(F.count_if(F.col(LABEL) == 1), F.count_if(F.col(LABEL) == 0)).first()
    facts = [(list(numbers), list(categories), bool(frauds and others))]
    if frauds and others:
        encoded = None
        for part in range(PARTS):
            rates = fit_rates(rows.where(F.col("_rf_part") != part), categories, f"{path}/rates_for_fit/part={part}")
            some = rates.apply(rows.where(F.col("_rf_part") == part), categories)
            encoded = some if encoded is None else encoded.unionByName(some)
        weight = F.when(F.col(LABEL) == 1, others / frauds).otherwise(1.0).alias("weight")
        inputs = [f"{c}_rate" for c in categories]
        encoded = reliable_checkpoint(encoded.select(F.col(LABEL).cast("double").alias(LABEL), weight, *map(_number, numbers), *inputs))
        forest = RandomForestClassifier(
            featuresCol="scaled", labelCol=LABEL, weightCol="weight", numTrees=60, maxDepth=8, minInstancesPerNode=5, seed=5
        )
        stages = [VectorAssembler(inputCols=[*numbers, *inputs], outputCol="inputs"), MaxAbsScaler(inputCol="inputs", outputCol="scaled"), forest]
        Pipeline(stages=stages).fit(encoded).save(f"{path}/model")
    # Written last: a fit without it is unfinished.
    spark.createDataFrame(facts, "numbers array<string>, categories array<string>, learned boolean").write.parquet(f"{path}/facts")


def load_scorer(spark: SparkSession, path: str) -> FraudScorer:
    facts = spark.read.parquet(f"{path}/facts").first()
    model = PipelineModel.load(f"{path}/model") if facts.learned else None
    return FraudScorer(FraudRates.read(spark.read.parquet(f"{path}/rates")), model, facts.numbers, facts.categories)


def arriving_transactions(spark: SparkSession, sources: dict[str, tuple[str, str, str]], max_files: int = MOST_FILES) -> DataFrame:
    """A stream of transactions without labels.  ``sources`` maps a split to its table's name, a folder and a file pattern."""
    parts = None
    for split, (table, folder, pattern) in sources.items():
        files = spark.readStream.schema(tb.SCHEMAS[table]).option("maxFilesPerTrigger", max_files)
        columns = [ID, tb.TIME, *NUMBERS, *CATEGORIES]
        rows = files.parquet(arriving_files(folder, pattern)).select(
            *columns, F.lit(split).alias(SPLIT), F.floor(F.col(tb.TIME) / 86400).cast("long").alias("day_index")
        )
        parts = rows if parts is None else parts.unionByName(rows)
    return parts


def run_scoring(arrivals: DataFrame, identity: DataFrame, scorer_path: str, table_dir: str, progress: str) -> None:
    """Scores all arrivals not yet scored, appends them to ``table_dir``, then stops; resumes from ``progress``.

    ``identity`` has one row per transaction at most.
    """
    scorer = load_scorer(arrivals.sparkSession, scorer_path)

    def finish(rows: DataFrame) -> DataFrame:
        return scorer.score(rows.join(identity, ID, "left"), [ID, SPLIT, "day_index"])

    stream = arrivals.writeStream.foreachBatch(lambda batch, _: merge_batch(batch, table_dir, finish))
    stream.option("checkpointLocation", progress).trigger(availableNow=True).start().awaitTermination()


def score_arriving_transactions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fits a fraud model on the train transactions before May 2018, then scores all later ones and the test transactions
    as they arrive."""
    root = out_dir or output_dir(spark, "scoring")
    identity = reliable_checkpoint(tb.identity_pair(spark, base_dir, IDENTITY).drop(SPLIT).dropDuplicates([ID]))
    early = tb.train_rows(spark, base_dir, [LABEL, tb.TIME, *NUMBERS, *CATEGORIES]).where(F.col(tb.TIME) < FITTED_BEFORE)
    fit_scorer(early.join(identity, ID, "left"), f"{root}/scorer")
    names = {"valid": tb.TRANSACTION_TABLES["train"], "test": tb.TRANSACTION_TABLES["test"]}
    arrivals = arriving_transactions(spark, {split: (name, base_dir, f"{name}.parquet") for split, name in names.items()})
    arrivals = arrivals.where((F.col(SPLIT) == "test") | (F.col(tb.TIME) >= FITTED_BEFORE))
    run_scoring(arrivals, identity, f"{root}/scorer", f"{root}/scores", f"{root}/progress")
    return spark.read.parquet(f"{root}/scores").select(ID, SPLIT, "probability", "prediction")
