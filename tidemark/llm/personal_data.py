"""Personal data in texts: strict patterns, plus candidates accepted by boosted trees.

Emails, IP addresses, payment cards and phone numbers in their usual form are
found by pattern and checked (value ranges, check digits, number of digits).
People also write them in other ways.  Generous generators therefore propose
every span that could be one, often overlapping.  Gradient-boosted trees judge
a candidate by its format and the words before it; they learn from the whole
corpus which formats and contexts go with the checked finds.  The signs by which
the strict patterns know a phone number or an address, a plus sign or ``@``, are
hidden from them: a number without a plus sign that otherwise reads like the
checked ones is likely one too.  For each kind a threshold is calibrated on
candidates the trees have not seen, and candidates above it join the checked
finds.

Everything runs as column expressions and Spark's own tree learner.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import SPANS, listed, matches, overlaps, replaced, spans
from tidemark.llm.storage import text_of, written

# Share of accepted unseen candidates that must be true finds.
PRECISION = 0.95
_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"

# Strict patterns, written so that a search never reads a stretch of text twice.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Generous forms of the same four kinds.
GENERATORS = {
    "email": r"(?<![^\s(\[])[^\s@(\[\x01\x02]{1,64}+(?:@| ?[(\[]at[)\]] ?)[^\s@\x01\x02]{3,255}+",
    "ip": r"(?<![0-9.,:])[0-9]{1,3}(?:[.,:][0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ._/-]{0,2}[0-9]{2,6}){2,4}(?![0-9])",
    "phone": r"(?<![0-9])(?:\+|00|\()?[0-9](?:[ ().\/-]{0,2}[0-9]){6,14}(?![0-9])",
}
# What tells the strict form of a kind from its other forms, and what the trees read in its place.
_HIDDEN = {"email": (r" ?[(\[]at[)\]] ?", "@"), "phone": (r"\A(?:\+|00|\()", "")}
# Words that announce each kind.
_CONTEXT = r"(?i)mail|contact|write|\bip\b|host|server|address|card|visa|pay|phone|tel|call|fax|mobile"
_FEATURES = ["kind", "length", "digits", "letters", "groups", "marks", "bracket", "dots", "announced", "colon"]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """True if the last digit is the check digit of the others."""

    def doubled(d: Column) -> Column:
        return F.when(d > 4, 2 * d - 9).otherwise(2 * d)

    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(digits, -i, F.lit(1)).cast("int"))
    total = F.aggregate(F.transform(values, lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d)), F.lit(0), lambda a, d: a + d)
    return total % 10 == 0


def _checked(kind: str, found: Column) -> Column:
    """The matches of a strict pattern that hold a possible value."""
    if kind == "ip":
        return F.filter(found, lambda m: m["value"].rlike(rf"\A{_BYTE}(?:\.{_BYTE}){{3}}\z"))
    if kind == "card":
        return F.filter(
            found, lambda m: F.when(F.length(_digits(m["value"])).between(12, 19), _passes_luhn(_digits(m["value"]))).otherwise(False)
        )
    if kind == "phone":
        return F.filter(found, lambda m: F.length(_digits(m["value"])).between(9, 15))
    return found


def _candidates(text: Column, kind: str, order: int) -> Column:
    """Spans of a generator with the features that the trees judge."""

    def counted(value: Column, pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)).cast("int")

    def described(m: Column) -> Column:
        value = F.regexp_replace(m["value"], *_HIDDEN[kind]) if kind in _HIDDEN else m["value"]
        features = {
            "length": F.least(F.length(value), F.lit(40)),
            "digits": F.least(counted(value, "[0-9]"), F.lit(20)),
            "letters": F.least(counted(value, r"\p{L}"), F.lit(20)),
            "groups": F.least(counted(value, "[0-9]+"), F.lit(6)),
            "marks": F.least(counted(value, r"[^\p{L}0-9 ]"), F.lit(6)),
            "bracket": value.contains("(").cast("int"),
            "dots": F.least(counted(value, "[.]"), F.lit(4)),
            "announced": m["before"].rlike(_CONTEXT).cast("int"),
            "colon": m["before"].rlike(r"[:=]\s*\z").cast("int"),
        }
        return F.struct(
            m["start"].alias("start"), F.lit(order).alias("order"), m["end"].alias("end"), F.lit(kind).alias("name"),
            F.lit(order).alias("kind"), *[f.alias(name) for name, f in features.items()],
        )

    return F.transform(matches(text, GENERATORS[kind]), described)


def _accepted(candidates: DataFrame, precision: float) -> DataFrame:
    """The candidates that the trees accept, with a threshold for each kind.

    ``checked`` tells whether a candidate is a checked find.  Candidates with
    equal features are one weighted row, so the trees see all of them.  Of the
    kinds with hidden signs, only some true finds are checked.  How many is read
    from the scores of the unseen checked ones, and all scores are raised by it.
    """
    vectors = candidates.groupBy(*_FEATURES).agg(F.avg(F.col("checked").cast("double")).alias("share"), F.count("*").alias("n"))
    vectors = written(VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(vectors), "candidate-features")
    halves = vectors.withColumn("learned", F.pmod(F.xxhash64(*_FEATURES), F.lit(2)) == 0)
    labelled = halves.select("*", F.explode(F.array(F.lit(0.0), F.lit(1.0))).alias("label")).withColumn(
        "weight", F.when(F.col("label") == 1, F.col("share")).otherwise(1 - F.col("share")) * F.col("n")
    ).where("weight > 0")
    learned = labelled.where("learned")
    if learned.select("label").distinct().count() < 2:
        return candidates.limit(0)
    trees = GBTClassifier(labelCol="label", weightCol="weight", maxIter=8, maxDepth=4, maxBins=48, seed=1, checkpointInterval=-1)
    model = trees.fit(learned.select("features", "label", "weight"))
    score = F.round(vector_to_array("probability")[1], 2)
    scored = written(model.transform(halves).select(*_FEATURES, "learned", "share", "n", score.alias("score")), "candidate-scores")
    # Unseen candidates at or above each score: the lowest score with enough checked finds is the threshold.
    unseen = scored.where("not learned")
    checked = F.col("share") * F.col("n")
    known = unseen.groupBy("kind").agg((F.sum(checked * F.col("score")) / F.nullif(F.sum(checked), F.lit(0.0))).alias("known"))
    partly = F.col("kind").isin([i for i, kind in enumerate(PATTERNS) if kind in _HIDDEN])
    true = F.when(partly, F.greatest(F.least(F.col("score") / F.col("known"), F.lit(1.0)), F.col("share"))).otherwise(F.col("share"))
    hits = F.coalesce(F.sum(true * F.col("n")), F.lit(0.0)).alias("hits")
    levels = unseen.join(F.broadcast(known), "kind").groupBy("kind", "score").agg(hits, F.sum("n").alias("n"))
    above = levels.alias("a").join(levels.alias("b"), F.expr("a.kind = b.kind and b.score >= a.score")).groupBy("a.kind", "a.score")
    thresholds = above.agg((F.sum("b.hits") / F.sum("b.n")).alias("precision")).where(F.col("precision") >= precision)
    thresholds = thresholds.groupBy("kind").agg(F.min("score").alias("threshold"))
    good = scored.join(F.broadcast(thresholds), "kind").where("score >= threshold").select(_FEATURES)
    return candidates.join(good, _FEATURES, "left_semi")


def personal_data(
    docs: DataFrame, precision: float = PRECISION, id_column: str = "doc_id", text_column: str = "text", carry_row: bool = False
) -> DataFrame:
    """Personal data in the whole text of every document.

    One row per input row: the id column, ``checked`` (spans of the strict
    patterns) and ``found`` (those and the accepted candidates that overlap
    none of them).  A span has a start, an end (code points, exclusive), its
    kind and the rank of its kind.  Null and empty texts have none.  Repeated
    rows are searched each.  With ``carry_row`` the input row follows as the
    struct ``row``; otherwise other columns are ignored.
    """
    text = text_of(text_column)
    kinds = list(PATTERNS)
    rows = docs.select(
        F.col(id_column).alias("_id"),
        *([F.struct("*").alias("row")] if carry_row else []),
        F.concat(*[spans(_checked(k, matches(text, PATTERNS[k])), k, i) for i, k in enumerate(kinds)]).alias("checked"),
        F.concat(*[_candidates(text, k, i) for i, k in enumerate(kinds)]).alias("_candidates"),
    )
    rows = written(rows.withColumn("_row", F.monotonically_increasing_id()), "personal-data")
    met = overlaps(rows, "_candidates", "checked", len(kinds))
    same = F.element_at("overlapped", F.col("c.order") + 1).alias("checked")
    candidates = written(met.select("_row", "c.*", same, (~F.array_contains("overlapped", True)).alias("_apart")), "candidates")
    span = F.struct("start", "order", "end", F.col("name").alias("kind"))
    added = _accepted(candidates, precision).where("_apart").groupBy("_row").agg(F.collect_list(span).alias("_added"))
    found = F.concat("checked", F.coalesce("_added", F.array().cast(SPANS)))
    return rows.join(added, "_row", "left").select(
        F.col("_id").alias(id_column), "checked", found.alias("found"), *(["row"] if carry_row else [])
    )


def redact(docs: DataFrame, precision: float = PRECISION, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with personal data replaced by its kind, such as ``[EMAIL]``; null texts stay null."""
    found = personal_data(docs, precision, id_column, text_column, carry_row=True)
    text = F.col("row").getField(text_column)
    return found.select(
        *[replaced(text, F.col("found")).alias(c) if c == text_column else F.col("row").getField(c).alias(c) for c in docs.columns]
    )


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Finds per document: how many of each kind, a digest of the checked ones, and all of them as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("checked", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return personal_data(docs).select(
        "doc_id",
        *map(count, PATTERNS),
        F.sha2(listed(F.col("checked")), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )
