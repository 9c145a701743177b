"""Secrets in texts: known forms by pattern, and unlabelled keys by tests of randomness.

Keys and tokens look random in the alphabet they are encoded in; names, paths
and words run together do not.  Each long token gets an encoding and three
tests: a chi-squared test of how evenly it uses the alphabet, a runs test of how
often it changes between kinds of characters, and the serial correlation of
neighbouring characters.  A token that fails to look random in its alphabet or
its correlation is out.  For the others, evenness and changes are measured
against ordinary text of the same length, so short tokens need clearer
evidence, and are combined to one p-value per token.  A false-discovery rule over the tokens of the whole corpus
then sets how small it must be.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.spans import SPANS, let, listed, matches, overlaps, spans
from tidemark.llm.storage import text_of, written

# Expected share of false finds among the tokens accepted as random.
FALSE_DISCOVERIES = 0.01

_ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?+\x20*+[:=]\x20*+["']?+([A-Za-z0-9+/_.=-]++)"""
PATTERNS = {"assign": _ASSIGNED, "access": "AKIA[A-Z0-9]++", "hex": "(?<![0-9a-f])[0-9a-f]{24,}+"}
# At least 20 characters with the padding. An equals sign before more of them assigns a value, which is a token of its own.
_IN_TOKEN = "[A-Za-z0-9+/_-]"
_TOKEN = f"(?<!{_IN_TOKEN})(?:{_IN_TOKEN}{{20,}}+(?:=++(?!{_IN_TOKEN}))?+|(?:{_IN_TOKEN}{{19}}=|{_IN_TOKEN}{{18}}==)(?!{_IN_TOKEN}|=))"

# Form and alphabet size of each encoding, the narrowest first.
_ENCODINGS = {r"[0-9a-f]+|[0-9A-F]+": 16, r"[A-Z2-7]+=*": 32, r"[A-Za-z0-9+/_-]+=*": 64}
# Chance that two characters of ordinary text are equal.
_COINCIDENCE = 0.066
# Chance that ordinary text changes between capitals, small letters, digits and signs from one character to the next.
_CHANGES = 0.12
# Standard errors that a random token may be from an even alphabet and from zero serial correlation.
_MOST_DEVIATION = 3.5


def _upper_tail(z: Column) -> Column:
    """P(Z > z) of the standard normal distribution, by the logistic approximation, for any z."""
    return 1 / (1 + F.exp(F.least(0.07056 * z * z * z + 1.5976 * z, F.lit(700.0))))


def _unevenness(token: Column, alphabet: Column) -> Column:
    """The chi-squared statistic of a token's characters against an evenly used alphabet."""
    squares = F.aggregate(
        F.array_distinct(F.split(token, "")),
        F.lit(0.0),
        lambda total, c: total + F.pow(F.length(token) - F.length(F.replace(token, c, F.lit(""))), F.lit(2.0)),
    )
    return squares * alphabet / F.length(token) - F.length(token)


def _evenness(token: Column, alphabet: Column, statistic: Column) -> Column:
    """Standard errors by which a token uses its alphabet more evenly than ordinary text of its length would.

    Text exceeds the chi-squared statistic of random characters by a part that
    grows with its length, which makes the test aware of the length.
    """
    excess = F.length(token) * F.greatest(alphabet * _COINCIDENCE - 1, F.lit(0.05))
    freedom = alphabet - 1
    return (freedom + excess - statistic) / F.sqrt(2 * freedom + 4 * excess)


def _alternation(token: Column) -> Column:
    """Standard errors by which a token changes between kinds of characters more often than ordinary text."""
    n = F.length(token) - 1
    runs = F.regexp_count(token, F.lit("[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+")) - 1
    return (runs - n * _CHANGES) / F.sqrt(n * (_CHANGES * (1 - _CHANGES)))


def _correlation(token: Column) -> Column:
    """Serial correlation of a token's characters, in standard errors."""

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda a, x: a + x)

    def correlated(codes: Column) -> Column:
        """``codes`` have the mean 0."""
        spread = total(F.transform(codes, lambda x: x * x))
        both = F.zip_with(F.slice(codes, 1, F.size(codes) - 1), F.slice(codes, 2, F.size(codes) - 1), lambda x, y: x * y)
        return F.when(spread > 0, total(both) / spread * F.sqrt(F.size(codes).cast("double"))).otherwise(F.lit(1e3))

    def centred(codes: Column) -> Column:
        return let(total(codes) / F.size(codes), lambda mean: let(F.transform(codes, lambda x: x - mean), correlated))

    return let(F.transform(F.filter(F.split(token, ""), lambda c: c != ""), lambda c: F.ascii(c).cast("double")), centred)


def _random_tokens(tokens: DataFrame, false_discoveries: float) -> DataFrame:
    """Distinct tokens that pass the tests at the given rate of false discoveries."""
    alphabet = F.coalesce(*[F.when(F.col("value").rlike(rf"\A(?:{form})\z"), F.lit(size)) for form, size in _ENCODINGS.items()])
    # Repeats of a token are one piece of evidence.
    tested = tokens.select("value").distinct().withColumn("alphabet", alphabet).where("alphabet is not null")
    # Text without a digit is made of words however evenly it uses its letters.
    tested = tested.where(F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]"))
    token, size, statistic = F.col("value"), F.col("alphabet"), F.col("statistic")
    tested = tested.withColumn("statistic", _unevenness(token, size))
    tested = tested.where((statistic <= size - 1 + _MOST_DEVIATION * F.sqrt(2.0 * (size - 1))) & (F.abs(_correlation(token)) <= _MOST_DEVIATION))
    combined = (_evenness(token, size, statistic) + _alternation(token)) / 2**0.5
    tested = tested.select("value", _upper_tail(combined).alias("p"))
    # P-values to two digits: a table of some thousand levels at most, however many tokens there are.
    level = F.floor(F.log10(F.greatest("p", F.lit(1e-60))) * 50)
    tested = written(tested.withColumn("level", level), "token-tests")
    levels = tested.groupBy("level").agg(F.count("*").alias("n"))
    upto = levels.alias("a").join(levels.alias("b"), F.expr("b.level <= a.level")).groupBy("a.level").agg(F.sum("b.n").alias("found"))
    allowed = upto.crossJoin(levels.agg(F.sum("n").alias("tests"))).where(
        F.pow(F.lit(10.0), (F.col("level") + 1) / 50) * F.col("tests") <= F.col("found") * false_discoveries
    )
    limit = allowed.agg(F.max("level").alias("limit"))
    return tested.join(F.broadcast(limit), F.expr("level <= limit")).select("value")


def secrets(
    docs: DataFrame, false_discoveries: float = FALSE_DISCOVERIES, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Secrets in the whole text of every document.

    One row per input row: the id column, ``known`` (spans of values assigned to
    a password, secret, token or key, of access key ids, and of long
    hexadecimal numbers) and ``found`` (those and the random tokens that overlap
    none of them, of kind ``random``).  A span has a start, an end (code points,
    exclusive), its kind and the rank of its kind.  Null and empty texts have
    none.  Repeated rows are searched each; other columns are ignored.
    """
    text = text_of(text_column)
    assigned = F.filter(matches(text, PATTERNS["assign"]), lambda m: F.length(F.regexp_extract(m["value"], _ASSIGNED, 1)) >= 6)
    access = F.filter(matches(text, PATTERNS["access"]), lambda m: F.length(m["value"]) >= 20)
    rows = docs.select(
        F.col(id_column).alias("_id"),
        F.concat(spans(assigned, "assign", 0), spans(access, "access", 1), spans(matches(text, PATTERNS["hex"]), "hex", 2)).alias("known"),
        matches(text, _TOKEN, context=1).alias("_tokens"),
    )
    rows = written(rows.withColumn("_row", F.monotonically_increasing_id()), "secrets")
    tokens = overlaps(rows, "_tokens", "known", len(PATTERNS)).where(~F.array_contains("overlapped", True))
    tokens = written(tokens.select("_row", "c.start", "c.end", "c.value"), "tokens")
    span = F.struct("start", F.lit(3).alias("order"), "end", F.lit("random").alias("kind"))
    added = tokens.join(_random_tokens(tokens, false_discoveries), "value").groupBy("_row").agg(F.collect_list(span).alias("_added"))
    return rows.join(added, "_row", "left").select(
        F.col("_id").alias(id_column), "known", F.concat("known", F.coalesce("_added", F.array().cast(SPANS))).alias("found")
    )


def secrets_digest(docs: DataFrame) -> DataFrame:
    """Finds per document: how many of each known kind, a digest of those, and all of them as text."""

    def count(kind: str) -> Column:
        return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secrets(docs).select(
        "doc_id", *map(count, PATTERNS), F.sha2(listed(F.col("known")), 256).alias("base_sha256"), listed(F.col("found")).alias("spans")
    )
