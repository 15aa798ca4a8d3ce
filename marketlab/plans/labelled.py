"""Labelled-point jobs: clean training rows, split, scale, fit and evaluate classifiers.

Rows are ``row_id, x0..x3, label``.  Training rows are distinct rows with all
four features present and a 0/1 label; the others are quarantined.  Splits are
seeded and exact in size, models are MLlib estimators trained on the
distributed rows, and every quality figure is an aggregate table.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlab.functions.columns import flag
from marketlab.operators.metrics import classification_report
from marketlab.operators.split import with_split
from marketlab.operators.stats import standardize
from marketlab.session import cut_lineage, temporary_cuts
from marketlab.sources.sinks import store_table, table_path, with_reason
from marketlab.sources.tables import read_table

FEATURES = ["x0", "x1", "x2", "x3"]
COLUMNS = ["row_id", *FEATURES, "label"]
SEED = 42
LOGIT_TEST_FRACTION = 0.3
FOREST_TEST_FRACTION = 0.2
FOREST_TREES = 100
FOREST_DEPTH = 10


# ---------------------------------------------------------------- clean rows and splits

def split_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct training rows, distinct quarantined rows with ``reason``)."""
    checked = with_reason(points.select(*COLUMNS).distinct(), [
        ("missing_feature", F.col("x0").isNull() | F.col("x1").isNull() | F.col("x2").isNull()
         | F.col("x3").isNull()),
        ("bad_label", F.col("label").isNull() | ~F.col("label").isin(0, 1)),
    ])
    return (checked.where(F.col("reason").isNull()).drop("reason"),
            checked.where(F.col("reason").isNotNull()))


def training_rows(points: DataFrame) -> DataFrame:
    """Distinct rows with all features present and a 0/1 label."""
    return split_points(points)[0]


def _training(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_rows(read_table(spark, tables_dir, "labelled_points"))


def load_labelled_points(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest labelled rows: quarantine incomplete ones and store the training table."""
    good, bad = split_points(read_table(spark, tables_dir, "labelled_points"))
    store_table(bad, "labelled_points_quarantine", None, out_dir)
    return store_table(good, "training_points", None, out_dir).select(*COLUMNS)


def split_labelled_frame(rows: DataFrame, test_fraction: float = LOGIT_TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Training rows with ``split`` 'train' or 'test'; exactly ceil(n * f) are 'test'."""
    return with_split(rows, "row_id", test_fraction, seed)


def split_labelled(spark: SparkSession, tables_dir: str, test_fraction: float = LOGIT_TEST_FRACTION,
                   seed: int = SEED) -> DataFrame:
    """Seeded exact-size train/test assignment of the training rows."""
    return split_labelled_frame(_training(spark, tables_dir), test_fraction, seed).select("row_id", "split")


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Population z-scores of the four features over all training rows."""
    z = standardize(_training(spark, tables_dir), [], FEATURES, suffix="__z")
    return z.select("row_id", *[F.col(f + "__z").alias(f"z{f[1:]}") for f in FEATURES], "label")


# ---------------------------------------------------------------- linear classifier

ZCOLS = ["z0", "z1", "z2", "z3"]


def fit_linear_classifier(rows: DataFrame, test_fraction: float = LOGIT_TEST_FRACTION, seed: int = SEED,
                          max_iter: int = 100):
    """Split, scale on the training part, fit a logistic regression by cross-entropy.

    Returns ``(model, train, test)``; ``train`` and ``test`` carry z-scored
    features ``z0..z3`` and a ``features`` vector.
    """
    split = cut_lineage(split_labelled_frame(rows, test_fraction, seed))
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    scaled_train = standardize(train, [], FEATURES, fit=train, suffix="__z")
    scaled_test = standardize(test, [], FEATURES, fit=train, suffix="__z")
    assembler = VectorAssembler(inputCols=[f + "__z" for f in FEATURES], outputCol="features")
    train_v = assembler.transform(scaled_train)
    test_v = assembler.transform(scaled_test)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=0.0,
                            standardization=False, fitIntercept=True, family="binomial", tol=1e-6)
    model = lr.fit(train_v.withColumn("label", F.col("label").cast("double")))
    return model, train_v, test_v


def predict_linear(model, scored: DataFrame) -> DataFrame:
    """``row_id, label, probability, prediction`` (1 when probability >= 0.5)."""
    out = model.transform(scored)
    p1 = vector_to_array(F.col("probability"))[1]
    return out.select("row_id", "label", p1.alias("probability"),
                      flag(p1 >= F.lit(0.5)).alias("prediction"))


@temporary_cuts()
def binary_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit the linear classifier, store the model, loss curve and test accuracy; predict test rows."""
    model, _, test = fit_linear_classifier(_training(spark, tables_dir))
    model.write().overwrite().save(table_path(spark, "linear_classifier_model", out_dir))
    store_table(loss_history(spark, model), "linear_classifier_loss", None, out_dir)
    predictions = store_table(predict_linear(model, test), "linear_classifier_predictions", None, out_dir)
    store_table(predictions.agg(F.count(F.lit(1)).alias("n_test"),
                                F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("accuracy")),
                "linear_classifier_accuracy", None, out_dir)
    return predictions


def loss_history(spark: SparkSession, model) -> DataFrame:
    """Mean training cross-entropy after each optimiser pass (one small row per pass)."""
    history = model.summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)],
                                 "iteration int, mean_log_loss double")


def training_loss_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean binary cross-entropy on the training part after each training pass."""
    model, _, _ = fit_linear_classifier(_training(spark, tables_dir))
    return loss_history(spark, model)


# ---------------------------------------------------------------- forest and rule

def fit_forest(rows: DataFrame, test_fraction: float = FOREST_TEST_FRACTION, seed: int = SEED,
               trees: int = FOREST_TREES, max_depth: int = FOREST_DEPTH):
    """Split and train a random forest on the unscaled features; returns ``(model, test)``."""
    split = cut_lineage(split_labelled_frame(rows, test_fraction, seed))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    train = assembler.transform(split.where(F.col("split") == "train"))
    test = assembler.transform(split.where(F.col("split") == "test"))
    forest = RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=trees, seed=seed,
                                    maxDepth=max_depth, featureSubsetStrategy="sqrt")
    model = forest.fit(train.withColumn("label", F.col("label").cast("double")))
    return model, test


@temporary_cuts()
def forest_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train a 100-tree forest, store its per-class report and predict the held-out rows."""
    model, test = fit_forest(_training(spark, tables_dir))
    predictions = model.transform(test).select("row_id", "label", F.col("prediction").cast("int").alias("prediction"))
    stored = store_table(predictions, "forest_predictions", None, out_dir)
    store_table(classification_report(stored), "forest_report", None, out_dir)
    return stored


def rule_classification_report(spark: SparkSession, tables_dir: str, feature: str = "x0",
                               threshold: float = 0.0) -> DataFrame:
    """Classification report of the rule 'predict 1 when feature > threshold'."""
    rows = _training(spark, tables_dir)
    predicted = rows.withColumn("prediction", flag(F.col(feature) > F.lit(threshold)))
    return classification_report(predicted)
