"""Monthly series jobs: align, profile and cluster climate-economy workbook series.

Every workbook carries three sheets: ``ONI`` (change of a climate index),
``CONSUMPTION`` and ``PRICES``, one value per month.  Cells arrive long
(``workbook, sheet, date, value``).  Jobs align the three sheets of each
workbook on date with SQL full-outer-join semantics (a repeated date multiplies
rows; a null date never matches), then describe, correlate, bin, smooth and
cluster the aligned rows.  Every statistic is keyed by workbook, so one job
covers any number of workbooks and grows with them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.functions.columns import flag, nan_to_null
from marketlab.operators.bootstrap import trend_band
from marketlab.operators.kmeans import grouped_kmeans
from marketlab.operators.stats import correlation_matrix, describe_columns, missing_counts, pearson, standardize
from marketlab.session import stored_result, temporary_cuts
from marketlab.sources.sinks import store_table
from marketlab.sources.tables import read_table

# Sheet name -> aligned column name.
SHEETS = {"ONI": "oni_change", "CONSUMPTION": "cons", "PRICES": "price"}
VALUES = ["oni_change", "cons", "price"]
ALIGNED = ["workbook", "date", *VALUES]
PAIRS = [("oni_change", "price"), ("cons", "price"), ("oni_change", "cons")]
GRID_POINTS = 200
PAIR_BINS = 10
# Moments per box of values, and bandwidths within which a box counts, in kernel densities.
KERNEL_TERMS, KERNEL_REACH = 20, 9.0


# ---------------------------------------------------------------- cells and alignment

def split_cells(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(distinct valid cells, distinct invalid cells with ``reason``).

    A cell is valid when its sheet is one of the three known sheets, its date is
    present and its value is a finite number.
    """
    value = F.col("value")
    reason = (F.when(~F.col("sheet").isin(*SHEETS), F.lit("unknown_sheet"))
              .when(F.col("date").isNull(), F.lit("no_date"))
              .when(value.isNull() | F.isnan(value), F.lit("no_value"))
              .when(F.abs(value) == F.lit(float("inf")), F.lit("infinite_value")))
    checked = rows.select("workbook", "sheet", "date", "value").distinct().withColumn("reason", reason)
    return (checked.where(F.col("reason").isNull()).drop("reason"),
            checked.where(F.col("reason").isNotNull()))


def load_workbooks_frame(rows: DataFrame) -> DataFrame:
    """Distinct valid workbook cells."""
    return split_cells(rows)[0]


def load_workbooks(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ingest workbook cells: quarantine unusable cells, store the rest partitioned by sheet."""
    good, bad = split_cells(read_table(spark, tables_dir, "workbook_rows"))
    store_table(bad, "workbook_cells_quarantine", None, out_dir)
    stored = store_table(good, "workbook_cells", ["sheet"], out_dir)
    return stored.select("workbook", "sheet", "date", "value")


def align_series(rows: DataFrame) -> DataFrame:
    """Full outer join of the three sheets of each workbook on date.

    Cells are distinct rows; NaN counts as null.  Rows ``workbook, date,
    oni_change, cons, price``.
    """
    cells = rows.select("workbook", "sheet", "date", "value").distinct()
    sheets = [cells.where(F.col("sheet") == name)
              .select("workbook", "date", nan_to_null(F.col("value")).alias(col))
              for name, col in SHEETS.items()]
    aligned = sheets[0]
    for other in sheets[1:]:
        aligned = aligned.join(other, ["workbook", "date"], "full")
    return aligned.select(*ALIGNED)


def complete_rows(aligned: DataFrame) -> DataFrame:
    """Aligned rows with a date and all three values."""
    return aligned.where(F.col("date").isNotNull() & F.col("oni_change").isNotNull()
                         & F.col("cons").isNotNull() & F.col("price").isNotNull())


def _aligned(spark: SparkSession, tables_dir: str) -> DataFrame:
    return align_series(read_table(spark, tables_dir, "workbook_rows"))


def series_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aligned rows of every workbook, sorted by workbook then date (missing dates last)."""
    return _aligned(spark, tables_dir).orderBy("workbook", F.asc_nulls_last("date"), *VALUES)


def series_missing_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per workbook and column: aligned rows and how many miss that column."""
    return missing_counts(_aligned(spark, tables_dir), ["workbook"], ["date", *VALUES])


def series_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, deviation, min, exact quartiles and max of each series per workbook."""
    return describe_columns(complete_rows(_aligned(spark, tables_dir)), ["workbook"], VALUES)


def series_summary_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """The same summary with sketch-based quartiles, for very long series."""
    return describe_columns(complete_rows(_aligned(spark, tables_dir)), ["workbook"], VALUES,
                            approximate=True, accuracy=accuracy)


def series_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the three series per workbook."""
    return correlation_matrix(complete_rows(_aligned(spark, tables_dir)), ["workbook"], VALUES)


def profile_frame(aligned: DataFrame) -> DataFrame:
    """Per workbook: aligned and complete rows, date range and correlations of the series."""
    complete = F.col("date").isNotNull() & F.col("oni_change").isNotNull() & F.col("cons").isNotNull() \
        & F.col("price").isNotNull()
    marked = aligned.withColumn("__complete", complete)

    def only(c: str) -> Column:
        return F.when(F.col("__complete"), F.col(c))

    kept = marked.select("workbook", "__complete", "date",
                         *[only(c).alias(f"__{c}") for c in VALUES])
    return (kept.groupBy("workbook")
            .agg(F.count(F.lit(1)).alias("n_aligned"),
                 F.count_if(F.col("__complete")).alias("n_complete"),
                 F.min(F.when(F.col("__complete"), F.col("date"))).alias("first_date"),
                 F.max(F.when(F.col("__complete"), F.col("date"))).alias("last_date"),
                 pearson("__oni_change", "__price").alias("r_oni_price"),
                 pearson("__cons", "__price").alias("r_cons_price"),
                 pearson("__oni_change", "__cons").alias("r_oni_cons")))


def series_profile(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Profile every workbook and store its missing counts, summary and correlation tables."""
    aligned = _aligned(spark, tables_dir)
    complete = complete_rows(aligned)
    store_table(missing_counts(aligned, ["workbook"], ["date", *VALUES]), "series_missing_counts", None, out_dir)
    store_table(describe_columns(complete, ["workbook"], VALUES), "series_summary", None, out_dir)
    store_table(correlation_matrix(complete, ["workbook"], VALUES), "series_correlation", None, out_dir)
    return profile_frame(aligned)


# ---------------------------------------------------------------- distributions

def kernel_density(values: DataFrame, keys: list[str], value_col: str, points: int = GRID_POINTS) -> DataFrame:
    """Gaussian kernel density per group on an even grid of ``points`` points.

    Bandwidth h = sd * n^(-1/5) (sample deviation); the grid runs from
    min - 3h to max + 3h.  Groups with fewer than two values or zero spread give
    no rows.

    The sum over all values is a fast Gauss transform.  Values are put in boxes of
    width h, and a box is described by ``KERNEL_TERMS`` moments around its middle,
    which merge map-side.  A power series in these gives the box's part in the density
    at every grid point within ``KERNEL_REACH`` bandwidths; beyond, the kernel is under
    1e-17.  So the work grows with rows plus grid points, not with their product.
    """
    stats = (values.where(F.col(value_col).isNotNull()).groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("__n"), F.stddev_samp(value_col).alias("__sd"),
                  F.min(value_col).alias("__min"), F.max(value_col).alias("__max"))
             .where((F.col("__n") >= 2) & (F.col("__sd") > 0))
             .withColumn("__h", F.col("__sd") * F.pow(F.col("__n").cast("double"), F.lit(-0.2)))
             .withColumn("__lo", F.col("__min") - F.lit(3.0) * F.col("__h"))
             .withColumn("__width", F.col("__max") + F.lit(3.0) * F.col("__h") - F.col("__lo")))
    group = [*keys, "__n", "__h", "__lo", "__width"]
    h, lo, width = F.col("__h"), F.col("__lo"), F.col("__width")
    box = F.floor((F.col(value_col) - lo) / h)
    off = F.col("__off")
    boxes = (values.where(F.col(value_col).isNotNull()).join(stats, keys).select(*group, box.alias("__box"), ((F.col(value_col) - lo) / h - box - 0.5).alias("__off"))
             .groupBy(*group, "__box").agg(*[F.sum(F.pow(off, F.lit(float(p))) * F.exp(-off * off / 2)).alias(f"__m{p}") for p in range(KERNEL_TERMS)]))
    middle, step = F.col("__box") + 0.5, width / h / F.lit(float(points - 1))
    first = F.greatest(F.ceil((middle - KERNEL_REACH) / step), F.lit(0)).cast("int")
    last = F.least(F.floor((middle + KERNEL_REACH) / step), F.lit(points - 1)).cast("int")
    away = F.col("grid_index") * step - middle
    series = F.lit(0.0)
    for p in reversed(range(KERNEL_TERMS)):
        series = series * away + F.col(f"__m{p}") / F.lit(float(math.factorial(p)))
    near = (boxes.withColumn("grid_index", F.explode(F.when(first <= last, F.sequence(first, last))))
            .select(*group, "grid_index", (series * F.exp(-away * away / 2)).alias("__k")))
    grid = stats.select(*group, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("grid_index"), F.lit(0.0).alias("__k"))
    return (grid.unionByName(near).groupBy(*group, "grid_index").agg(F.sum("__k").alias("__k"))
            .select(*keys, "grid_index", (lo + width * F.col("grid_index") / F.lit(float(points - 1))).alias("grid_value"),
                    (F.greatest("__k", F.lit(0.0)) / (h * F.lit(math.sqrt(2.0 * math.pi)) * F.col("__n"))).alias("density")))


def _long(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.unpivot(keys, VALUES, "column_name", "value")


def series_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian kernel density of each series per workbook on a 200-point grid."""
    long = _long(complete_rows(_aligned(spark, tables_dir)).select("workbook", *VALUES), ["workbook"])
    return kernel_density(long, ["workbook", "column_name"], "value")


def pair_distribution(complete: DataFrame, keys: list[str], bins: int = PAIR_BINS,
                      within: list[str] | None = None) -> DataFrame:
    """Binned joint counts of each series pair per group: the numbers behind a scatter plot.

    With ``within`` columns, counts are split by them while all share the group's bins.
    """
    within = within or []
    stats = complete.groupBy(*keys).agg(*[F.min(c).alias(f"__min_{c}") for c in VALUES],
                                        *[F.max(c).alias(f"__max_{c}") for c in VALUES])
    withs = complete.join(stats, keys, "inner")

    def bin_of(c: str) -> Column:
        lo, hi = F.col(f"__min_{c}"), F.col(f"__max_{c}")
        raw = F.floor(F.lit(float(bins)) * (F.col(c) - lo) / (hi - lo))
        return F.when(hi == lo, F.lit(0)).otherwise(F.least(raw, F.lit(bins - 1))).cast("int")

    parts = [F.struct(F.lit(x).alias("col_x"), F.lit(y).alias("col_y"),
                      bin_of(x).alias("bin_x"), bin_of(y).alias("bin_y")) for x, y in PAIRS]
    return (withs.select(*keys, *within, F.explode(F.array(*parts)).alias("__p"))
            .groupBy(*keys, *within, "__p.col_x", "__p.col_y", "__p.bin_x", "__p.bin_y")
            .agg(F.count(F.lit(1)).alias("n")))


def series_pair_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joint 10 x 10 binned counts of each pair of series per workbook."""
    return pair_distribution(complete_rows(_aligned(spark, tables_dir)), ["workbook"])


@stored_result
def series_pairs_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same counts within each regime; all regimes of a workbook share its bins."""
    assigned, _ = fit_series_regimes(_aligned(spark, tables_dir))
    return pair_distribution(assigned.select(*ALIGNED, "cluster"), ["workbook"], within=["cluster"]).select(
        "workbook", "col_x", "col_y", "cluster", "bin_x", "bin_y", "n")


def lead_lag(rows: DataFrame, most: int = 12) -> DataFrame:
    """Correlation of each month's index change with the other series 0 to ``most`` months later.

    A month needs only the two cells that are compared; repeated months give every combination.
    ``peak`` marks the lag of the largest correlation by size, the shortest of equals.
    """
    cells = load_workbooks_frame(rows).withColumn("month", F.year("date") * 12 + F.month("date"))
    lags = F.explode(F.sequence(F.lit(0), F.lit(most)))
    index = cells.where("sheet = 'ONI'").select("workbook", "month", F.col("value").alias("x"), lags.alias("lag")).withColumn("month", F.col("month") + F.col("lag"))
    names = F.when(F.col("sheet") == "CONSUMPTION", "cons").when(F.col("sheet") == "PRICES", "price")
    later = cells.select("workbook", "month", names.alias("column_name"), F.col("value").alias("y")).where("column_name is not null")
    found = index.join(later, ["workbook", "month"]).groupBy("workbook", "column_name", "lag").agg(F.count("*").alias("n"), pearson("x", "y").alias("r"))
    series = Window.partitionBy("workbook", "column_name")
    near = F.when(F.abs("r") >= F.max(F.abs("r")).over(series) - 1e-9, F.col("lag"))
    return found.withColumn("__near", near).select("workbook", "column_name", "lag", "n", "r", flag(F.col("lag") == F.min("__near").over(series)).alias("peak"))


def series_lead_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each workbook's climate index takes to show in consumption and price."""
    return lead_lag(read_table(spark, tables_dir, "workbook_rows"))


def series_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of each series across workbooks per month."""
    long = _long(complete_rows(_aligned(spark, tables_dir)), ["workbook", "date"])
    return (long.groupBy("date", "column_name")
            .agg(F.count_distinct("workbook").alias("n_workbooks"), F.count(F.lit(1)).alias("n_rows"),
                 F.avg("value").alias("mean_value")))


# ---------------------------------------------------------------- regimes

def fit_series_regimes(aligned: DataFrame, k: int = 3, seed: int = 42):
    """Cluster each workbook's complete rows into ``k`` regimes on z-scored series.

    Returns the k-means result with rows ``workbook, date, oni_change, cons,
    price, z_*, cluster``; clusters are numbered by ascending centre of price.
    """
    scaled = standardize(complete_rows(aligned), ["workbook"], VALUES, suffix="__z")
    zcols = [f"z_{c}" for c in VALUES]
    for c in VALUES:
        scaled = scaled.withColumnRenamed(c + "__z", f"z_{c}")
    fit = grouped_kmeans(scaled, ["workbook"], zcols, k=k, seed=seed, id_cols=[*ALIGNED],
                         order_by=["z_price", "z_oni_change", "z_cons"])
    return fit.assigned, fit.centers


@temporary_cuts()
def series_regimes(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cluster every workbook's complete rows into three regimes; store per-regime density and trend."""
    assigned, _ = fit_series_regimes(_aligned(spark, tables_dir))
    stored = store_table(assigned.select(*ALIGNED, "cluster"), "series_regimes", None, out_dir)
    store_table(density_by_cluster(stored), "series_density_by_cluster", None, out_dir)
    store_table(trend_by_cluster(stored), "series_trend_by_cluster", None, out_dir)
    return stored


def density_by_cluster(regimes: DataFrame) -> DataFrame:
    """Kernel density of each series within each regime of each workbook."""
    long = _long(regimes.select("workbook", "cluster", *VALUES), ["workbook", "cluster"])
    return kernel_density(long, ["workbook", "cluster", "column_name"], "value")


def trend_by_cluster(regimes: DataFrame, x: str = "oni_change", y: str = "price") -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per workbook and regime, with fit and standard errors."""
    stats = (regimes.groupBy("workbook", "cluster")
             .agg(F.regr_count(F.col(y), F.col(x)).alias("n"),
                  F.regr_slope(F.col(y), F.col(x)).alias("slope"),
                  F.regr_intercept(F.col(y), F.col(x)).alias("intercept"),
                  F.regr_r2(F.col(y), F.col(x)).alias("r2"),
                  F.regr_sxx(F.col(y), F.col(x)).alias("__sxx"),
                  F.regr_syy(F.col(y), F.col(x)).alias("__syy"),
                  F.regr_sxy(F.col(y), F.col(x)).alias("__sxy"),
                  F.regr_avgx(F.col(y), F.col(x)).alias("__mx")))
    sse = F.greatest(F.col("__syy") - F.col("slope") * F.col("__sxy"), F.lit(0.0))
    s2 = F.try_divide(sse, (F.col("n") - 2).cast("double"))
    s2 = F.when(F.col("n") > 2, s2)
    se_slope = F.sqrt(F.try_divide(s2, F.col("__sxx")))
    se_intercept = F.sqrt(s2 * (F.lit(1.0) / F.col("n") + F.try_divide(F.col("__mx") * F.col("__mx"), F.col("__sxx"))))
    return stats.select("workbook", "cluster", F.col("n").cast("long"), "slope", "intercept", "r2",
                        se_slope.alias("se_slope"), se_intercept.alias("se_intercept"))


@stored_result
def series_trend_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trend of price on index change within each regime of each workbook."""
    assigned, _ = fit_series_regimes(_aligned(spark, tables_dir))
    return trend_by_cluster(assigned)


@stored_result
def series_trend_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 95% band around each of these trend lines, on a grid over the regime's index changes."""
    assigned, _ = fit_series_regimes(_aligned(spark, tables_dir))
    return trend_band(assigned, ["workbook", "cluster"], "oni_change", "price")


@stored_result
def series_density_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kernel density of each series within each regime of each workbook."""
    assigned, _ = fit_series_regimes(_aligned(spark, tables_dir))
    return density_by_cluster(assigned)
