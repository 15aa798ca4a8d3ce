r"""Secrets in texts: candidate strings, filtered by a random forest.

A candidate is a private key block, the whole value after a credential name, a key in the
form that a known service issues, or a run of letters, digits and ``+ / _ -`` with a digit in
it.  The forest sees its length, how often the kind of character changes, how much of it
dictionary words cover, whether it is part of a path and what stands beside it, and removes
false positives.

The forest learns from labelled findings: any table of ``FEATURES`` columns and ``label``.
Where nobody has labelled findings yet, it starts from made-up ones (``finding_examples``).
The sample that it is fitted on is bounded (``sample`` findings, chosen by hash, up to half of
them secrets so that rare ones are seen).

Defined results for odd input: null and empty texts have no findings; rows repeated with id
and text are reported once; if the labels hold one class only, all findings get that class;
an empty table gives no rows.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlab.llm.finding_examples import made_up_texts
from marketlab.llm.marked_rows import split_by_key
from marketlab.session import cut_lineage
from marketlab.sources.tables import read_table

CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{8,}+"
#: Changes between digits, lower-case and upper-case letters.
CHANGE = r"(?<=[0-9])(?=[^0-9])|(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])"
CREDENTIAL = r"(?i:password|passwd|passphrase|pwd|secret|token|api[_-]?key|access[_-]?key|private[_-]?key|credential)"
#: What stands between a credential's name and its value.
SIGN = r"""[\w-]{0,20}\\?["'\]]{0,2}\s{0,8}(?:==?|:=?|=>)\s{0,8}\\?["'`]?"""
ASSIGNED = CREDENTIAL + SIGN + "$"
#: Passwords may consist of digits only; a number after another name is a count.
PASSWORD = r"(?i:password|passwd|passphrase|pwd)" + SIGN + "$"
#: Up to the closing quote, else up to white space, without the punctuation of the sentence.
VALUE = (r"""(?<=[=:>"'`\s])(?<=[=:>]\s{0,8}\\?["'`]?)(?<=""" + CREDENTIAL + SIGN + r""")(?:(?<=\\")[^"\\\r\n]++(?=\\")"""
         r"""|(?<=[^\\]")(?:[^"\\\r\n]++|\\.)++(?=")|(?<=')(?:[^'\\\r\n]++|\\.)++(?=')|(?<=`)[^`\r\n]++(?=`)"""
         r"""|(?![=>\\])(?:[^\s"'`<.,;]++|[.,;]++(?=[^\s"'`.,;])|["'`](?<![\s=:]["'`])(?![\s,;)}\]>]|\z)|<(?!/))++)""")
#: Keys that services issue with a prefix of their own, and signed web tokens.
ISSUED = (r"(?<![A-Za-z0-9])(?:A[KS]IA[0-9A-Z]{16}(?![0-9A-Za-z])|gh[pousr]_[A-Za-z0-9]{30,}+|github_pat_[A-Za-z0-9_]{22,}+|glpat-[A-Za-z0-9_-]{20,}+"
          r"|[sr]k_(?:live|test)_[A-Za-z0-9]{10,}+|whsec_[A-Za-z0-9+/=]{16,}+|sk-[A-Za-z0-9_-]{20,}+|xox[a-z]-[A-Za-z0-9-]{10,}+|xapp-[A-Za-z0-9-]{10,}+"
          r"|AIza[A-Za-z0-9_-]{35}|GOCSPX-[A-Za-z0-9_-]{20,}+|SG\.[A-Za-z0-9_-]{16,}+\.[A-Za-z0-9_-]{16,}+|npm_[A-Za-z0-9]{36}|pypi-[A-Za-z0-9_-]{50,}+"
          r"|hf_[A-Za-z0-9]{30,}+|dop_v1_[0-9a-f]{64}|shp[a-z]{2}_[0-9a-fA-F]{32}|eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]{10,}+)")
#: A private key up to its last line or, if that is missing, as far as lines of a key follow.
KEY_BLOCK = (r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----(?:(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z0-9 ]{0,60}-----"
             r"|(?:(?:\s|\\[nr])++[A-Z][A-Za-z-]++: [^\r\n]++)*+(?:(?:\s|\\[nr])*+(?:[A-Za-z0-9+/=]{20,}+|[A-Za-z0-9+/=]++\s*+\z))*+)")
FINDING = "|".join([KEY_BLOCK, VALUE, ISSUED, CANDIDATE])
#: Values that only stand for a secret: placeholders, types, and code that fetches one.
STAND_IN = (r"(?i)^(?:none|null|nil|true|false|undefined|str|string|int|bytes|bool|boolean|required|optional|<.*>?|\[.*\]|\$?\{.*|\$[a-z_]+|%\w|x+"
            r"|[a-z_][a-z_.]*[(\[].*|(?:self|this|os|process|config|settings|args|env)\..*|[^\p{L}\p{N}]+)$")
#: Words that identifiers, hosts and file names are made of.
DICTIONARY = ("access account admin app archive backup build cache client code config data date default docs document "
              "download error example file group home image index item key lib list local log mail main name network "
              "node number order page path phone private project public release report request root sample server "
              "service session source src static store system table temp test text time update upload user value version web").split()
FEATURES = ["length", "changes", "digits", "upper", "distinct", "covered", "in_path", "assigned", "credential", "placeholder",
            "named", "password", "issued", "stand_in", "sentence"]


def candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, version, start, value, before, after`` and the features of every candidate.

    ``start`` is in code points; ``version`` tells texts with the same id apart.
    """
    text = F.col("text")
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .withColumn("values", F.regexp_extract_all(text, F.lit(FINDING), F.lit(0))).where(F.size("values") > 0))
    gaps = F.split(text, FINDING, -1)
    parts = (rows.select("id", F.xxhash64("text").alias("version"), F.posexplode(F.arrays_zip(
                 F.col("values").alias("value"), gaps.alias("gap"), F.slice(gaps, 2, F.size(gaps)).alias("next"),
                 F.concat(F.array(F.lit("")), "values").alias("last"))))
             .where(F.col("col.value").isNotNull())
             .select("id", "version", "pos", F.col("col.value").alias("value"),
                     F.right(F.concat(F.right("col.last", F.lit(64)), "col.gap"), F.lit(64)).alias("before"),
                     F.left(F.col("col.next"), F.lit(20)).alias("after"), F.char_length("col.gap").alias("gap"))
             .dropDuplicates(["id", "version", "pos"]))
    so_far = Window.partitionBy("id", "version").orderBy("pos").rowsBetween(Window.unboundedPreceding, 0)
    value, size = F.col("value"), F.char_length("value")
    return (parts.withColumn("start", F.sum(F.col("gap") + size).over(so_far) - size)
            .select("id", "version", "start", "value", "before", "after", *[f.cast("double").alias(n) for n, f in zip(FEATURES, (
                size, F.regexp_count(value, F.lit(CHANGE)) / size, F.regexp_count(value, F.lit("[0-9]")) / size,
                F.regexp_count(value, F.lit("[A-Z]")) / size, F.size(F.array_distinct(F.split(value, ""))),
                1 - F.char_length(F.regexp_replace(F.lower(value), "|".join(DICTIONARY), "")) / size,
                (value.contains("/") | F.col("before").rlike(r"[/.\\]$") | F.col("after").rlike(r"^[/\\.@]\w")),
                F.col("before").rlike(r"[=:]\s*[\"']?$"), F.col("before").rlike(CREDENTIAL),
                F.concat("before", "value", "after").rlike("(?i)(example|sample|dummy|placeholder|xxxx|your)"),
                F.col("before").rlike(ASSIGNED), F.col("before").rlike(PASSWORD), value.rlike(ISSUED) | value.startswith("-----BEGIN "), value.rlike(STAND_IN),
                # "The secret: be kind" goes on after the value.
                F.col("before").rlike(r":\s+$") & value.rlike(r"^\p{L}{1,7}$") & F.col("after").rlike(r"^[.,;]?\s+\p{L}")))]))


def fit_forest(labelled: DataFrame, sample: int = 20_000, trees: int = 30, depth: int = 6, seed: int = 7):
    """A function that adds ``probability`` to findings, learned from ``labelled`` findings."""
    n, positive = labelled.agg(F.count("*"), F.sum("label")).first()
    if not n or positive in (0, n):
        return lambda found: found.withColumn("probability", F.lit(float(bool(n and positive))))
    share = F.when(F.col("label") == 1, max(sample / 2, sample - n + positive) / positive).otherwise(max(sample / 2, sample - positive) / (n - positive))
    some = labelled.where(F.pmod(F.xxhash64("id", "start"), F.lit(1 << 30)) < share * (1 << 30))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, probabilityCol="chances",
                                    bootstrap=False, featureSubsetStrategy="0.5")
    model = forest.fit(assembler.transform(some.select(*FEATURES, "label")))
    return lambda found: model.transform(assembler.transform(found)).withColumn("probability", vector_to_array("chances")[1])


def labelled_candidates(texts: DataFrame) -> DataFrame:
    """The candidates of texts with a ``label`` (``id, text, label``), each with the label of its text."""
    return candidates(texts, "id").join(texts.select("id", "label"), "id")


def _examples(spark: SparkSession) -> DataFrame:
    """The made-up texts, handed over as Arrow: a list of rows would start Python processes that executors then keep."""
    rows, schema = made_up_texts()
    return spark.createDataFrame(pa.table(list(map(pa.array, zip(*rows))), ["id", "text", "label"]), schema)


def _judged(docs: DataFrame, labelled: DataFrame | None, id_col: str, text_col: str) -> DataFrame:
    found = cut_lineage(candidates(docs, id_col, text_col))
    judge = fit_forest(labelled if labelled is not None else labelled_candidates(_examples(docs.sparkSession)))
    return judge(found).withColumn("is_secret", F.col("probability") >= 0.5)


def secrets(docs: DataFrame, labelled: DataFrame | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, start, value, probability, is_secret`` of every candidate in ``docs``."""
    return _judged(docs, labelled, id_col, text_col).select("id", "start", "value", "probability", "is_secret")


def mask_secrets(docs: DataFrame, mask: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced; all rows and columns stay.

    A secret that can't be an ordinary short word is also replaced where it is repeated.
    """
    lasting = F.when(F.col("is_secret") & F.col("value").rlike(r"(?s)^(?:.{8,}|(?=.*[0-9]).{6,})$"), F.struct(F.char_length("value").alias("n"), F.col("value").alias("v")))
    found = (_judged(docs, None, "doc_id", "text").groupBy(F.col("id").alias("__id"), F.col("version").alias("__version"))
             .agg(F.array_sort(F.collect_list(F.struct("start", "is_secret"))).alias("__found"), F.reverse(F.array_sort(F.collect_set(lasting))).alias("__lasting"))
             .where(F.exists("__found", lambda f: f["is_secret"])))
    found = cut_lineage(found)
    docs, others = split_by_key(docs, "doc_id", found.select("__id"))
    # The text's findings and what lies between them, in turn.
    values, gaps = F.regexp_extract_all("text", F.lit(FINDING), F.lit(0)), F.split("text", FINDING, -1)
    parts = F.zip_with(gaps, F.arrays_zip(values.alias("value"), F.col("__found.is_secret").alias("is_secret")), lambda gap, f: F.concat(
        gap, F.when(f["is_secret"], F.lit(mask)).otherwise(F.coalesce(f["value"], F.lit("")))))
    masked = F.aggregate(F.col("__lasting.v"), F.array_join(parts, ""), lambda text, value: F.replace(text, value, F.lit(mask)))
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & (F.xxhash64("text") == F.col("__version"))
    return docs.join(found, same, "left").withColumn("text", F.when(F.col("__found").isNull(), F.col("text")).otherwise(masked)).select(
        *docs.columns).unionByName(others)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Candidates in all documents, with the forest's verdict; values are cut to four characters."""
    return secrets(read_table(spark, tables_dir, "documents")).select(
        F.col("id").alias("doc_id"), "start", F.char_length("value").alias("length"), F.left("value", F.lit(4)).alias("begins"), "probability", "is_secret")
