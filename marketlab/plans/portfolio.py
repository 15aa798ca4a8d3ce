"""Portfolio jobs: validate problems, build cost matrices, score and pick asset subsets.

A *problem* is a set of n assets with expected returns ``mu`` (table
``portfolio_assets``) and a covariance matrix (table ``asset_covariance``).
Selecting assets is a 0/1 vector x; its cost is x'Qx with
``Q = lam * cov - diag(mu)``: risk minus return.  A selection is stored as a
bit mask (bit i = asset i) and as a string of n '0'/'1' characters, asset 0
first.

Exhaustive scoring enumerates the 2^n masks of a problem.  Masks are produced
in chunks: one small row per (problem, chunk) is shuffled to spread chunks over
all tasks, and only then expanded into masks, so a problem with many assets
never lands in one task.  Masks are scored a block at a time against the problem's
packed upper-triangle terms (n(n+1)/2 at most, a few hundred doubles); no
mask-by-cell join is materialised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.session import cut_lineage, temporary_cuts
from marketlab.sources.sinks import store_table
from marketlab.sources.tables import read_table

MAX_ASSETS = 24
MASK_CHUNK = 4096
#: Masks in a row whose costs are summed up together; divides ``MASK_CHUNK``.
MASK_BLOCK = 32
SPARSE_CUTOFF = 1e-9
BEST_K = 3


# ---------------------------------------------------------------- validation

def problem_status(assets: DataFrame, cov: DataFrame) -> DataFrame:
    """One row per problem in either table: ``problem_id, n_assets, status``.

    ``status`` is ``ok``, else the first failed check of ``bad_assets`` (indices
    are not 0..n-1 without repeats), ``missing_cell``, ``extra_cell`` (repeated
    or out-of-range cells) and ``asymmetric``.
    """
    a = (assets.groupBy("problem_id")
         .agg(F.count(F.lit(1)).alias("n_assets"), F.count_distinct("i").alias("__n_distinct"),
              F.min("i").alias("__min_i"), F.max("i").alias("__max_i")))
    cells = cov.groupBy("problem_id", "i", "j").agg(F.count(F.lit(1)).alias("__copies"),
                                                    F.min("cov").alias("cov"))
    mirrored = cells.select("problem_id", F.col("j").alias("i"), F.col("i").alias("j"),
                            F.col("cov").alias("__cov_t"))
    with_n = cells.join(a.select("problem_id", "n_assets"), "problem_id", "left")
    in_range = (F.col("i") >= 0) & (F.col("j") >= 0) & (F.col("i") < F.col("n_assets")) & (F.col("j") < F.col("n_assets"))
    checked = with_n.join(mirrored, ["problem_id", "i", "j"], "left")
    c = (checked.groupBy("problem_id")
         .agg(F.count_if(in_range).alias("__n_in_range"),
              F.count_if(~in_range | in_range.isNull() | (F.col("__copies") > 1)).alias("__n_extra"),
              F.count_if(in_range & (F.col("__cov_t").isNull() | (F.col("__cov_t") != F.col("cov"))))
              .alias("__n_asym")))
    both = a.join(c, "problem_id", "full")
    n = F.coalesce(F.col("n_assets"), F.lit(0))
    good_assets = ((n >= 1) & (F.col("__n_distinct") == n) & (F.col("__min_i") == 0)
                   & (F.col("__max_i") == n - 1))
    status = (F.when(~F.coalesce(good_assets, F.lit(False)), F.lit("bad_assets"))
              .when(F.coalesce(F.col("__n_in_range"), F.lit(0)) < n * n, F.lit("missing_cell"))
              .when(F.coalesce(F.col("__n_extra"), F.lit(0)) > 0, F.lit("extra_cell"))
              .when(F.coalesce(F.col("__n_asym"), F.lit(0)) > 0, F.lit("asymmetric"))
              .otherwise(F.lit("ok")))
    return both.select("problem_id", n.cast("long").alias("n_assets"), status.alias("status"))


def validate_portfolios(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Check every problem; store the invalid ones in a quarantine table."""
    status = problem_status(read_table(spark, tables_dir, "portfolio_assets"),
                            read_table(spark, tables_dir, "asset_covariance"))
    stored = store_table(status, "portfolio_status", None, out_dir)
    store_table(stored.where(F.col("status") != "ok"), "portfolio_quarantine", None, out_dir)
    return stored


def valid_problems(assets: DataFrame, cov: DataFrame, status: DataFrame | None = None) -> DataFrame:
    """``problem_id, n`` of every valid problem; ``status`` is that of :func:`problem_status`, when known."""
    if status is None:
        status = problem_status(assets, cov)
    return (status.where(F.col("status") == "ok")
            .select("problem_id", F.col("n_assets").cast("int").alias("n")))


# ---------------------------------------------------------------- cost matrix

def cost_matrix(assets: DataFrame, cov: DataFrame, lam: float = 1.0, valid: DataFrame | None = None) -> DataFrame:
    """``problem_id, i, j, q`` for every cell of every valid problem, q = lam*cov - diag(mu).

    ``valid`` (from :func:`valid_problems`) is computed and stored here when not
    given: both tables are filtered by it, and the checks read both tables.
    """
    if valid is None:
        valid = cut_lineage(valid_problems(assets, cov))
    valid = valid.select("problem_id")
    cells = cov.join(valid, "problem_id", "left_semi")
    mu = assets.join(valid, "problem_id", "left_semi").select("problem_id", "i", "mu")
    q = F.lit(float(lam)) * F.col("cov") - F.when(F.col("i") == F.col("j"), F.col("mu")).otherwise(F.lit(0.0))
    return (cells.join(mu, ["problem_id", "i"], "inner")
            .select("problem_id", "i", "j", q.alias("q")))


def portfolio_cost_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risk-minus-return cost matrix of every valid portfolio problem."""
    return cost_matrix(read_table(spark, tables_dir, "portfolio_assets"),
                       read_table(spark, tables_dir, "asset_covariance"))


def sparse_terms(q: DataFrame, cutoff: float = SPARSE_CUTOFF) -> DataFrame:
    """Upper-triangle cells (j >= i) whose magnitude exceeds ``cutoff``."""
    return q.where((F.col("j") >= F.col("i")) & (F.abs(F.col("q")) > F.lit(cutoff)))


def sparse_cost_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-negligible upper-triangle cost terms of every valid problem."""
    return sparse_terms(portfolio_cost_matrix(spark, tables_dir))


# ---------------------------------------------------------------- scoring

def packed_terms(q: DataFrame, valid: DataFrame) -> DataFrame:
    """Per valid problem: ``n`` and ``terms``, the non-zero upper-triangle terms in order of (i, j).

    A term has ``pair``, the mask of its one or two assets, and the weight ``w``.  The weight of
    an off-diagonal term is 2q (q(i,j) and q(j,i) are equal), so x'Qx is the sum of the weights
    of terms whose assets are all chosen.
    """
    w = F.when(F.col("i") == F.col("j"), F.col("q")).otherwise(F.lit(2.0) * F.col("q"))
    cells = F.sort_array(F.collect_list(F.struct("i", "j", w.alias("w"))))

    def bit(idx):
        return F.call_function("shiftleft", F.lit(1).cast("long"), idx)
    terms = (q.where((F.col("j") >= F.col("i")) & (F.col("q") != 0))
             .groupBy("problem_id")
             .agg(F.transform(cells, lambda t: F.struct(bit(t["i"]).bitwiseOR(bit(t["j"])).alias("pair"), t["w"].alias("w")))
                  .alias("terms")))
    return (valid.join(terms, "problem_id", "left")
            .select("problem_id", "n", F.coalesce(F.col("terms"), F.array().cast(terms.schema["terms"].dataType))
                    .alias("terms")))


def mask_cost(mask: Column, term: Column) -> Column:
    """x'Qx of ``mask``: an aggregate over rows that each hold one of the problem's terms (see :func:`packed_terms`)."""
    return F.sum(F.when(mask.bitwiseAND(term["pair"]) == term["pair"], term["w"]).otherwise(F.lit(0.0)))


def mask_bits(mask: Column, n: Column) -> Column:
    """The selection as n '0'/'1' characters, asset 0 first."""
    return F.reverse(F.call_function("lpad", F.bin(mask), n, F.lit("0")))


def bits_mask(bits: Column) -> Column:
    """Inverse of :func:`mask_bits`."""
    return F.conv(F.reverse(bits), 2, 10).cast("long")


def enumerate_masks(problems: DataFrame, chunk: int = MASK_CHUNK, partitions: int | None = None,
                    step: int = 1) -> DataFrame:
    """Every mask 0 .. 2^n - 1 of each problem, spread over tasks by (problem, chunk).

    With a ``step`` that divides ``chunk``, only every step-th mask, from 0.
    Problems above ``MAX_ASSETS`` assets are refused: exhaustive enumeration is
    only exact up to there, and a candidate table should be scored instead.
    """
    spark = problems.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    refused = F.raise_error(F.lit(f"problem has more than {MAX_ASSETS} assets")).cast("long")
    total = F.when(F.col("n") > MAX_ASSETS, refused).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("n")))
    n_chunks = F.greatest(F.lit(1).cast("long"), (total + F.lit(chunk - 1)) / F.lit(chunk)).cast("long")
    chunks = (problems
              .withColumn("__chunk", F.explode(F.sequence(F.lit(0).cast("long"), n_chunks - 1)))
              .repartition(parts, "problem_id", "__chunk"))
    lo = F.col("__chunk") * F.lit(chunk)
    hi = F.least(lo + F.lit(chunk - 1), total - 1)
    return chunks.withColumn("mask", F.explode(F.sequence(lo, hi, F.lit(step).cast("long"))))


def packed_problems(assets: DataFrame, cov: DataFrame, lam: float = 1.0, status: DataFrame | None = None) -> DataFrame:
    """Per valid problem: ``n`` and packed ``terms``, stored once (one small row per problem)."""
    valid = cut_lineage(valid_problems(assets, cov, status))
    return cut_lineage(packed_terms(cost_matrix(assets, cov, lam, valid), valid))


def scored_masks(assets: DataFrame, cov: DataFrame, lam: float = 1.0,
                 packed: DataFrame | None = None, best: int | None = None) -> DataFrame:
    """``problem_id, n, __chunk, mask, cost`` for all masks of all valid problems.

    The terms are summed up for a block of masks at a time, by compiled aggregates that stay in
    the task of their chunk.  A lambda over the terms would be interpreted for every mask.
    For :func:`top_masks`, ``best`` leaves out masks that ``best`` others of their block undercut,
    so that few have to be sorted.
    """
    if packed is None:
        packed = packed_problems(assets, cov, lam)
    firsts = enumerate_masks(packed, step=MASK_BLOCK).withColumn("term", F.explode_outer("terms"))
    blocks = (firsts.groupBy("problem_id", "n", "__chunk", F.col("mask").alias("first"))
              .agg(*[mask_cost(F.col("mask") + F.lit(k), F.col("term")).alias(f"cost_{k}") for k in range(MASK_BLOCK)]))
    blocks = blocks.select("problem_id", "n", "__chunk", "first", F.array(*[f"cost_{k}" for k in range(MASK_BLOCK)]).alias("costs"))
    # A problem of few assets has less than a block, and keeps all masks; NaN is above all costs.
    total, nan = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("n")), F.lit(float("nan"))
    if best and best <= MASK_BLOCK:
        limit = F.when(total >= MASK_BLOCK, F.sort_array("costs")[best - 1]).otherwise(nan)
    else:
        limit = nan
    masks = blocks.withColumn("limit", limit).select("*", F.posexplode("costs").alias("place", "cost"))
    return (masks.withColumn("mask", F.col("first") + F.col("place"))
            .where((F.col("mask") < total) & (F.col("cost") <= F.col("limit")))
            .select("problem_id", "n", "__chunk", "mask", "cost"))


def score_portfolios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cost of every asset subset (all 2^n masks) of every valid problem."""
    scored = scored_masks(read_table(spark, tables_dir, "portfolio_assets"),
                          read_table(spark, tables_dir, "asset_covariance"))
    return scored.select("problem_id", "mask", mask_bits(F.col("mask"), F.col("n")).alias("bits"), "cost")


def top_masks(scored: DataFrame, k: int) -> DataFrame:
    """The ``k`` lowest-cost masks per problem (ties: smaller mask), with ``rank`` from 1.

    First the best ``k`` of every (problem, chunk) - rows are already
    partitioned that way - then the best ``k`` of those few per problem.
    """
    local = Window.partitionBy("problem_id", "__chunk").orderBy("cost", "mask")
    firsts = scored.withColumn("__r", F.row_number().over(local)).where(F.col("__r") <= k)
    overall = Window.partitionBy("problem_id").orderBy("cost", "mask")
    return (firsts.withColumn("rank", F.row_number().over(overall).cast("int"))
            .where(F.col("rank") <= k).drop("__r"))


def best_portfolios(spark: SparkSession, tables_dir: str, k: int = BEST_K) -> DataFrame:
    """The ``k`` cheapest asset subsets of every valid problem."""
    scored = scored_masks(read_table(spark, tables_dir, "portfolio_assets"),
                          read_table(spark, tables_dir, "asset_covariance"), best=k)
    return top_masks(scored, k).select("problem_id", "rank", "mask",
                                       mask_bits(F.col("mask"), F.col("n")).alias("bits"), "cost")


@temporary_cuts()
def portfolio_selection(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pick the cheapest subset of every valid problem; quarantine invalid problems; store choices."""
    assets = read_table(spark, tables_dir, "portfolio_assets")
    cov = read_table(spark, tables_dir, "asset_covariance")
    status = cut_lineage(problem_status(assets, cov))
    store_table(status.where(F.col("status") != "ok"), "portfolio_quarantine", None, out_dir)
    best = top_masks(scored_masks(assets, cov, packed=packed_problems(assets, cov, status=status), best=1), 1)
    chosen = best.select("problem_id", "mask", mask_bits(F.col("mask"), F.col("n")).alias("bits"), "cost",
                         F.bit_count(F.col("mask")).cast("int").alias("n_chosen"))
    return store_table(chosen, "portfolio_selection", None, out_dir)


# ---------------------------------------------------------------- sampled selections

def valid_samples(samples: DataFrame) -> DataFrame:
    """Samples whose spins are all +1 or -1, with ``bits`` (+1 -> '0', -1 -> '1')."""
    spins = F.col("spins")
    ok = (spins.isNotNull()
          & F.forall(spins, lambda v: v.isNotNull() & ((v == 1) | (v == -1))))
    bits = F.array_join(F.transform(spins, lambda v: F.when(v == -1, F.lit("1")).otherwise(F.lit("0"))), "")
    return samples.where(ok).select("sample_id", "problem_id", bits.alias("bits"))


def outcome_counts(samples: DataFrame) -> DataFrame:
    """Per problem and distinct selection: ``n``, ``share`` and lexical ``rank``."""
    valid = valid_samples(samples)
    counts = valid.groupBy("problem_id", "bits").agg(F.count(F.lit(1)).alias("n"))
    per_problem = Window.partitionBy("problem_id")
    lexical = Window.partitionBy("problem_id").orderBy("bits")
    return (counts.withColumn("share", F.col("n") / F.sum("n").over(per_problem))
            .withColumn("rank", F.row_number().over(lexical).cast("int")))


def outcome_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each selection occurs among a solver's samples, per problem."""
    return outcome_counts(read_table(spark, tables_dir, "portfolio_samples"))


def sample_quality_frame(samples: DataFrame, assets: DataFrame, cov: DataFrame, lam: float = 1.0) -> DataFrame:
    """Per valid problem with samples: top selection, its cost, the optimum and the optimal share."""
    packed = packed_problems(assets, cov, lam)
    counts = (valid_samples(samples).groupBy("problem_id", "bits").agg(F.count(F.lit(1)).alias("__count"))
              .join(packed, "problem_id", "inner")
              .where(F.length("bits") == F.col("n")))
    costed = (counts.withColumn("term", F.explode_outer("terms")).groupBy("problem_id", "bits", "__count")
              .agg(mask_cost(bits_mask(F.col("bits")), F.col("term")).alias("cost")))
    best = (top_masks(scored_masks(assets, cov, lam, packed, best=1), 1)
            .select("problem_id", F.col("cost").alias("best_cost")))
    per = (costed.join(best, "problem_id", "inner")
           .groupBy("problem_id", "best_cost")
           .agg(F.sum("__count").alias("n_samples"),
                F.min_by(F.struct("bits", "cost"), F.struct(-F.col("__count"), F.col("bits"))).alias("__top"),
                F.sum(F.when(F.abs(F.col("cost") - F.col("best_cost")) <= F.lit(1e-12), F.col("__count"))
                      .otherwise(F.lit(0))).alias("__n_opt")))
    return per.select("problem_id", F.col("n_samples").cast("long"),
                      F.col("__top.bits").alias("top_bits"), F.col("__top.cost").alias("top_cost"),
                      "best_cost", (F.col("__top.cost") - F.col("best_cost")).alias("gap"),
                      (F.col("__n_opt") / F.col("n_samples")).alias("p_optimal"))


def sample_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each problem's most frequent sampled selection with the exact optimum."""
    return sample_quality_frame(read_table(spark, tables_dir, "portfolio_samples"),
                                read_table(spark, tables_dir, "portfolio_assets"),
                                read_table(spark, tables_dir, "asset_covariance"))
