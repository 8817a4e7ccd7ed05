"""Find credentials in text: a pattern proposes, a random forest removes false findings.

Any long run of key characters that contains a digit is a candidate, and right
after a telling name or an assignment also a shorter one or one without digits. An
equals sign ends a name; only at the end of a value is it part of it. The forest
looks at its length, at how often it changes between letters, digits and signs,
at how much of it is made of dictionary words, at whether it is part of a path,
and at the words next to it. It is trained on labelled findings, best those that
``candidates`` makes of labelled text.

Null and empty texts have no candidates. Everything is DataFrame expressions and
Spark's own random forest.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .spans import running_total

_NAMED = r"(?<=(?i:token|secret|password|passwd|api.?key|access.?key|credentials?|auth|private.?key)(?:\x20is)?[\x20:=\"']{1,4})"
_ASSIGNED = r"(?<=[=:]\x20{0,2}[\"']?)"
CANDIDATE = (
    r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z0-9+/_.-]{6})"
    rf"(?:(?=[A-Za-z+/_.-]*+[0-9])[A-Za-z0-9+/_.-]{{16,}}+|(?:{_ASSIGNED}|{_NAMED})[A-Za-z0-9+/_.-]++)={{0,2}}+"
)
CONTEXT_CHARS = 40
# Parts of ordinary words and identifiers, enough to tell a name from a random string.
DICTIONARY = (
    "account address archive backup build cache change check client config content count create data default delete demo document "
    "error event example file filter folder format group handler header image index input install item library license list local "
    "login manager message model module name network number object order output package page parameter password path placeholder "
    "product project query read release report request resource response result sample search secret server service session "
    "setting source status string system table target template test text time token type update user value version window write your"
).split()
NAMES = r"(token|secret|passw|api.?key|access.?key|credential|auth|private.?key)"
HARMLESS = r"(commit|revision|checksum|digest|sha-?[0-9]+|md5|uuid|example|sample|dummy|isbn|order|invoice|version)"
FEATURES = ("length", "changes", "kinds", "variety", "digits", "dictionary", "path", "named", "assigned", "harmless")
SECRET = 0.5


def features(value: Column, before: Column, after: Column) -> dict[str, Column]:
    n = F.greatest(F.length(value), F.lit(1)).cast("double")
    share = lambda pattern: F.regexp_count(value, F.lit(pattern)) / n
    without = lambda pattern: 1 - F.length(F.regexp_replace(value, pattern, "")) / n
    near = F.lower(F.concat_ws(" ", before, after))
    return {
        "length": n,
        "changes": share("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"),
        "kinds": sum(value.rlike(p).cast("double") for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]")),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / n,
        "digits": share("[0-9]"),
        "dictionary": without("(?i)" + "|".join(sorted(DICTIONARY, key=len, reverse=True))),
        "path": (value.rlike(r"/[a-z_.-]+/|\.[a-z]{1,4}$") | before.rlike(r"[/\\]$")).cast("double"),
        "named": F.lower(before).rlike(NAMES).cast("double"),
        "assigned": before.rlike(r"[=:]\s*[\"']?$").cast("double"),
        "harmless": near.rlike(HARMLESS).cast("double"),
    }


def _with_features(findings: DataFrame) -> DataFrame:
    found = features(*(F.coalesce(c, F.lit("")) for c in ("value", "before", "after")))
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features", handleInvalid="keep").transform(findings.withColumns(found))


def fit(findings: DataFrame, trees: int = 30, depth: int = 7, seed: int = 1) -> RandomForestClassificationModel:
    """Train on labelled findings: ``value``, ``before``, ``after`` (text next to it), ``is_secret``."""
    rows = findings.where("length(value) > 0 AND is_secret IS NOT NULL").withColumn("label", F.col("is_secret").cast("double"))
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=seed, featureSubsetStrategy="onethird").fit(_with_features(rows))


def candidates(docs: DataFrame, key: str = "doc_id", text: str = "text", keep_all: bool = False) -> DataFrame:
    """``key``, ``start``, ``end``, ``value``, ``before``, ``after`` of every candidate; offsets count characters.

    With ``keep_all``, a document without any has one row of nulls.
    """
    docs = docs.select(F.col(key), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("_text"))
    docs = docs.withColumn("_values", F.regexp_extract_all("_text", F.lit(CANDIDATE), F.lit(0)))
    docs = docs if keep_all else docs.where(F.size("_values") > 0)
    gap = lambda g: F.struct(F.length(g).alias("size"), F.left(g, F.lit(CONTEXT_CHARS)).alias("head"), F.right(g, F.lit(CONTEXT_CHARS)).alias("tail"))
    docs = docs.select(key, "_values", F.transform(F.split("_text", CANDIDATE, -1), gap).alias("_gaps"))
    n = F.size("_values")
    before = F.slice("_gaps", F.lit(1), n)
    ends = running_total(F.zip_with(before, "_values", lambda gap, value: gap["size"] + F.length(value)))
    zipped = F.arrays_zip(F.col("_values").alias("value"), before.alias("gap"), F.slice("_gaps", F.lit(2), n).alias("next"), ends.alias("end"))

    def candidate(x: Column) -> Column:
        start = x["end"] - F.length(x["value"])
        return F.struct(start.alias("start"), x["end"].alias("end"), x["value"].alias("value"), x["gap"]["tail"].alias("before"), x["next"]["head"].alias("after"))

    found = F.transform(zipped, candidate)
    return docs.select(key, (F.explode_outer if keep_all else F.explode)(found).alias("_f")).select(key, "_f.*")


def score(found: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """Add ``score``, the forest's probability that a candidate is a secret."""
    rated = model.transform(_with_features(found))
    return rated.select(*found.columns, vector_to_array("probability")[1].alias("score"))


def scan(docs: DataFrame, model: RandomForestClassificationModel, key: str = "doc_id", text: str = "text", least_score: float = SECRET) -> DataFrame:
    """``key``, ``n_candidates``, ``n_secrets`` and ``secrets`` (start, end, score) of every document."""
    row = F.struct(F.monotonically_increasing_id().alias("row"), F.col(key).alias("key")).alias("_doc")  # rows may lack an id or share one
    rated = score(candidates(docs.select(row, F.col(text).alias("_whole")), "_doc", "_whole", keep_all=True), model)
    secret = F.when(F.col("value").isNotNull() & (F.col("score") >= least_score), F.struct("start", "end", "score"))
    per_doc = rated.groupBy("_doc").agg(F.count("value").alias("n_candidates"), F.sort_array(F.collect_list(secret)).alias("secrets"))
    return per_doc.select(F.col("_doc.key").alias(key), "n_candidates", F.size("secrets").cast("long").alias("n_secrets"), "secrets")
