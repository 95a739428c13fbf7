"""Secret scan: known credential forms, and tokens that pass a battery of randomness tests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hoopflow.llm.tables import read_table

# kind, pattern, group whose length counts, smallest length of that group
FORMS = (
    (
        "assign",
        "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
)
# Tokens tested for randomness: long runs of encoding characters.
TOKEN = "[A-Za-z0-9+/_-]{20,}"
HEX_DIGITS = "0123456789abcdef"
LOWER_DIGITS = "0123456789abcdefghijklmnopqrstuvwxyz"
UPPER_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BASE64 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz+/_-"
# Share of accidental discoveries tolerated among a document's discoveries.
FALSE_DISCOVERY_RATE = 0.01
# Largest absolute z-score that the runs and serial-correlation tests let pass.
MAX_Z = 3.3

_SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:string>>"


def _spans(text: Column, pattern: str, kind: str, rank: int, keep) -> Column:
    """Spans of a pattern's leftmost non-overlapping matches, in code points.

    Start positions are running sums over the text between matches and the matches themselves.
    `keep` takes a match and its second group and says whether the span counts.
    """
    second = F.regexp_extract_all(text, F.lit(pattern), F.lit(2 if "|passwd|" in pattern else 0))
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        second.alias("value"),
    )

    def step(seen: Column, part: Column) -> Column:
        start = seen["at"] + F.length(part["gap"])
        end = start + F.coalesce(F.length(part["hit"]), F.lit(0))
        span = F.struct(
            start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
            end.alias("end"), part["hit"].alias("value"),
        )
        found = F.when(
            part["hit"].isNotNull() & keep(part["hit"], part["value"]), F.concat(seen["spans"], F.array(span))
        ).otherwise(seen["spans"])
        return F.struct(end.alias("at"), found.cast(_SPAN).alias("spans"))

    none = F.array().cast(_SPAN)
    first = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    return F.when(text.rlike(pattern), F.aggregate(parts, first, step, lambda seen: seen["spans"])).otherwise(none)


def _normal_below(z: Column) -> Column:
    """Probability that a standard normal value lies below z."""
    return 1 / (1 + F.exp(F.least(F.lit(700.0), -(1.5976 * z + 0.070566 * z * z * z))))


def _decoded(span: Column) -> Column:
    """The token as digits of its encoding: hex of either case, with or without dashes, has 16 of them."""
    bare = F.replace(span["value"], F.lit("-"), F.lit(""))
    is_hex = bare.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    return F.struct(span.alias("span"), F.when(is_hex, F.lower(bare)).otherwise(span["value"]).alias("digits"))


def _tested(decoded: Column) -> Column:
    """Run the battery on one token: its p-value against ordinary wording, and whether its order looks random."""
    span, token = decoded["span"], decoded["digits"]
    alphabet = (
        F.when(token.rlike("^[0-9a-f]+$"), F.lit(HEX_DIGITS))
        .when(token.rlike("^[0-9a-z]+$"), F.lit(LOWER_DIGITS))
        .when(token.rlike("^[0-9A-Z]+$"), F.lit(UPPER_DIGITS))
        .otherwise(F.lit(BASE64))
    )
    letters = F.split(token, "")
    squares = F.aggregate(
        F.array_distinct(letters),
        F.lit(0.0),
        lambda total, c: total + F.pow((F.length(token) - F.length(F.replace(token, c, F.lit("")))).cast("double"), F.lit(2.0)),
    )
    zero = F.lit(0.0)
    start = F.struct(*[zero.alias(name) for name in ("n", "last", "total", "squared", "lagged", "high", "changes")], zero.alias("first"))

    def walk(seen: Column, c: Column) -> Column:
        # Positions in the alphabet, centred so that high and low halves have opposite signs.
        x = F.instr(alphabet, c).cast("double") - (F.length(alphabet) + 1) / 2
        changed = (seen["n"] > 0) & ((x > 0) != (seen["last"] > 0))
        return F.struct(
            (seen["n"] + 1).alias("n"), x.alias("last"), (seen["total"] + x).alias("total"),
            (seen["squared"] + x * x).alias("squared"), (seen["lagged"] + x * seen["last"]).alias("lagged"),
            (seen["high"] + F.when(x > 0, 1.0).otherwise(0.0)).alias("high"),
            (seen["changes"] + F.when(changed, 1.0).otherwise(0.0)).alias("changes"),
            F.when(seen["n"] == 0, x).otherwise(seen["first"]).alias("first"),
        )

    def judge(s: Column) -> Column:
        n, k = s["n"], F.length(alphabet).cast("double")
        chi = k / n * squares - n
        # Ordinary wording repeats letters: its statistic grows with length by this much per character.
        excess = F.when(k == 16, 0.1 * k - 1).otherwise(0.065 * k - 1)
        p = _normal_below((chi - (k - 1 + excess * n)) / F.sqrt(2 * (k - 1 + 2 * excess * n)))
        # Ordinary wording keeps its digits together: about one change between letters and digits is usual.
        # Chernoff's bound gives the probability of so many. It counts for tokens as even as random ones of
        # their encoding and length, together with the evenness (Fisher's method for two tests).
        mixed = F.greatest(F.regexp_count(token, F.lit("[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])")).cast("double"), F.lit(1.0))
        both = F.greatest(p * F.exp(mixed - 1 - mixed * F.log(mixed)), F.lit(1e-300))
        even = chi <= k - 1 + MAX_Z * F.sqrt(2 * (k - 1) * (n - 1) / n)
        p = F.when(even, F.least(p, both * (1 - F.log(both)))).otherwise(p)
        runs = 2 * s["high"] * (n - s["high"]) / n + 1
        spread = F.sqrt(F.greatest((runs - 1) * (runs - 2) / (n - 1), F.lit(0.01)))
        mean = s["total"] / n
        # Sum of products of neighbours' deviations from the mean.
        lagged = s["lagged"] - mean * (2 * s["total"] - s["first"] - s["last"]) + (n - 1) * mean * mean
        serial = lagged / F.greatest(s["squared"] - n * mean * mean, F.lit(1e-9)) * F.sqrt(n)
        orderly = (F.abs(s["changes"] + 1 - runs) > MAX_Z * spread) | (F.abs(serial) > MAX_Z)
        # Longer tokens carry more evidence, so they weigh more in the false-discovery control.
        return F.struct((p / F.least(n / 32, F.lit(2.0))).alias("p"), (~orderly).alias("unordered"), span.alias("span"))

    return F.aggregate(letters, start, walk, judge)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """Secrets in every whole text: doc_id, `base` spans of known forms and `random` spans of random tokens.

    A token is reported as random when its letters are spread more evenly than ordinary wording allows
    (chi-squared, and for even tokens the mixing of letters and digits, with a weighted false-discovery
    control over the document's tokens) and when their
    order passes the runs and serial-correlation tests. Null and empty texts give empty arrays,
    repeated rows are each scanned and other columns are ignored.
    """
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    forms = [
        _spans(F.col("text"), pattern, kind, rank, lambda hit, value, least=least: F.length(value) >= least)
        for rank, (kind, pattern, _, least) in enumerate(FORMS)
        if kind != "hex"
    ]
    # Runs of hex digits are maximal, so demanding their length in the pattern finds the same spans faster.
    forms.append(_spans(F.col("text"), "[0-9a-f]{32,}", "hex", 2, lambda hit, value: F.lit(True)))
    mixed = _spans(
        F.col("text"), TOKEN, "random", len(FORMS), lambda hit, value: hit.rlike("[0-9]") & hit.rlike("[A-Za-z]")
    )
    found = rows.select("doc_id", F.array_sort(F.concat(*forms)).alias("base"), F.transform(mixed, _decoded).alias("tokens"))
    tested = found.select("doc_id", "base", F.transform("tokens", _tested).alias("tested"))
    ranked = tested.withColumn("ps", F.sort_array(F.transform("tested", lambda t: t["p"])))
    cut = ranked.withColumn(
        "cut",
        F.array_max(
            F.transform(
                "ps", lambda p, i: F.when(p <= FALSE_DISCOVERY_RATE * (i + 1) / F.size("ps"), p).otherwise(F.lit(-1.0))
            )
        ),
    )
    chosen = F.filter("tested", lambda t: t["unordered"] & (t["p"] <= F.col("cut")))
    return cut.select("doc_id", "base", F.transform(chosen, lambda t: t["span"]).alias("random"))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, digest and places of the secrets in each document."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.array_sort(F.concat("base", "random"))).alias("spans"),
        F.size("random").cast("long").alias("n_random"),
    )
