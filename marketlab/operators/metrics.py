"""Classification quality as small aggregate tables.

Every metric comes from one grouped count of (label, prediction) pairs, so a
report over billions of predictions shuffles at most a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["metric_row", "precision", "recall", "f1", "support"]


def _div0(a: Column, b: Column) -> Column:
    """a / b with 0 / 0 (and x / 0) giving 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def classification_report(predictions: DataFrame, label_col: str = "label",
                          prediction_col: str = "prediction", classes: tuple[int, ...] = (0, 1)) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means.

    Rows: one per class (``metric_row`` is the class as text), ``accuracy``
    (f1 = accuracy, support = n, others null), ``macro avg`` and ``weighted avg``.
    A ratio with a zero denominator is 0.
    """
    lab, pred = F.col(label_col), F.col(prediction_col)
    aggs = [F.count(F.lit(1)).alias("n"), F.count_if(lab == pred).alias("correct")]
    for c in classes:
        aggs += [F.count_if((lab == c) & (pred == c)).alias(f"tp{c}"),
                 F.count_if(pred == c).alias(f"pp{c}"),
                 F.count_if(lab == c).alias(f"s{c}")]
    totals = predictions.agg(*aggs)
    per_class = []
    for c in classes:
        p = _div0(F.col(f"tp{c}"), F.col(f"pp{c}"))
        r = _div0(F.col(f"tp{c}"), F.col(f"s{c}"))
        f1 = _div0(F.lit(2.0) * p * r, p + r)
        per_class.append((str(c), p, r, f1, F.col(f"s{c}")))
    rows = [F.struct(F.lit(name).alias("metric_row"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
                     s.cast("long").alias("support")) for name, p, r, f, s in per_class]
    k = float(len(classes))
    n = F.col("n")
    accuracy = _div0(F.col("correct"), n)
    rows.append(F.struct(F.lit("accuracy").alias("metric_row"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), accuracy.alias("f1"),
                         n.cast("long").alias("support")))

    def mean(idx: int) -> Column:
        return sum((pc[idx] for pc in per_class[1:]), per_class[0][idx]) / F.lit(k)

    def weighted(idx: int) -> Column:
        total = sum((pc[idx] * pc[4] for pc in per_class[1:]), per_class[0][idx] * per_class[0][4])
        return _div0(total, n)

    rows.append(F.struct(F.lit("macro avg").alias("metric_row"), mean(1).alias("precision"),
                         mean(2).alias("recall"), mean(3).alias("f1"), n.cast("long").alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("metric_row"), weighted(1).alias("precision"),
                         weighted(2).alias("recall"), weighted(3).alias("f1"), n.cast("long").alias("support")))
    return totals.select(F.explode(F.array(*rows)).alias("__r")).select("__r.*")


def accuracy(predictions: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """One row: ``n`` and ``accuracy`` (share of predictions equal to the label)."""
    return predictions.agg(F.count(F.lit(1)).alias("n"),
                           F.avg((F.col(label_col) == F.col(prediction_col)).cast("double")).alias("accuracy"))


def mean_log_loss(scored: DataFrame, label_col: str, margin_col: str) -> Column:
    """Mean binary cross-entropy from logits z: mean(max(z, 0) - z*y + log1p(exp(-|z|)))."""
    z, y = F.col(margin_col), F.col(label_col).cast("double")
    return F.avg(F.greatest(z, F.lit(0.0)) - z * y + F.log1p(F.exp(-F.abs(z))))
