"""Find personal data in texts by weak supervision, with column expressions only.

Patterns propose spans, some by known beginnings of keys or by the words before.  Three labelers then vote on each: one checks the format,
one knows real-world values such as country codes or card issuers (a gazetteer),
one reads the words before the span.  Nobody labels spans by hand; expectation
maximisation estimates from the votes how reliable each labeler is, and a logistic
classifier learns the resulting probabilities from votes and shape.  The classifier
decides on proposals that no format defines exactly, such as credentials.

Spans count code points from 0 and end before ``end``.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.llm.tables import read_table

LOCAL = "A-Za-z0-9._%+-"
#: Patterns by kind.  A match starts where a run starts or the last match ended, so long runs are read once.
PATTERNS = {
    "email": rf"(?:\G|(?<![{LOCAL}]))[{LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"(?<![0-9])[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": r"(?i)(?<![a-z])(?:password|passwd|pwd|secret|token|api[_-]?key)[\"']?[ ]?[=:][ ]?[\"']?[^\s\"',;]{6,}+",
    "access_key": r"(?<![A-Za-z0-9_-])(?:AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|sk_live_|xox[abprs]-)[A-Za-z0-9_-]{12,}+",
    "local_phone": r"(?=[0-9(])(?<=(?i:phone|tel|mobile|fax|call)(?i: no| number)?[.:]{0,2} ?)[0-9(][ ().0-9-]+[0-9]",
}
#: Kinds that a format defines exactly; the others need the classifier's consent.
EXACT = ("email", "ip", "card", "phone")
#: A text without this sign or pattern has no span of the kind.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]{2}|[0-9][ -][0-9]", "phone": r"\+[0-9]", "secret": "[=:]",
         "access_key": "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|sk_live_|xox[abprs]-",
         "local_phone": r"(?i)(?:phone|tel|mobile|fax|call)(?: no| number)?[.:]{0,2} ?[0-9(]"}

#: Values known to be real: mail providers, card issuers, country codes, names of credentials.
KNOWN = {
    "email": r"(?i)@(?:[a-z0-9-]+\.)*(?:gmail|googlemail|yahoo|hotmail|outlook|icloud|aol|gmx|web|proton|protonmail|example)\.[a-z.]+$",
    "ip": r"^(?!0\.|127\.|255\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|7|20|27|30|31|32|33|34|36|39|40|41|43|44|45|46|47|48|49|5[1-8]|6[0-6]|81|82|84|86|9[0-58])",
    "secret": r"(?i)^(?:password|passwd|pwd|api[_-]?key)",
    "access_key": r"^(?:A[KS]IA[A-Z0-9]{16}$|AIza|gh[pousr]_|github_pat_|glpat-|sk_live_|xox)",
    "local_phone": r"^(?:0[1-9]|\([0-9]{2,5}\)|[2-9][0-9]{2}[ .-][0-9]{3}[ .-])",
}
#: Words before a span that speak for its kind, and words that speak against any.
CUES = {
    "email": r"(?i)mail|contact|write to", "ip": r"(?i)\bip\b|host|address|logged", "card": r"(?i)card|visa|credit|payment",
    "phone": r"(?i)phone|tel|call|mobile|fax", "secret": r"(?i)login|user|account|credential",
    "access_key": r"(?i)key|token|secret|credential|login", "local_phone": r"(?i)phone|tel|call|mobile|fax",
}
COUNTER_CUES = r"(?i)version|isbn|issn|order no|invoice|part number|build"
CONTEXT = 30

LABELERS = ("format", "gazetteer", "context")
FEATURES = (*LABELERS, "digits", "size")


def _matches(kind: str) -> Column:
    """Spans of a pattern in ``text``: start, end, value and the text before."""
    pattern = F.lit(PATTERNS[kind])
    pieces, found = F.split("text", pattern, -1), F.regexp_extract_all("text", pattern, F.lit(0))
    return F.when(F.col("text").rlike(NEEDS[kind]), F.struct(pieces.alias("pieces"), found.alias("found")))


def _format_holds(kind: str, value: Column) -> Column:
    """Whether a match of the pattern is a real value by its own rules."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    size = F.length(digits)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.regexp_replace(part, "^0+", "")).between(0, 3)
                        & (F.coalesce(F.regexp_replace(part, "^0+(?=[0-9])", "").try_cast("int"), F.lit(999)) <= 255))
    if kind == "card":
        return size.between(13, 19) & F.call_function("luhn_check", digits)
    if kind in ("phone", "local_phone"):
        return size.between(9 if kind == "phone" else 7, 15)
    if kind == "secret":
        return value.rlike("[=:].*[0-9]") & value.rlike("[=:].*[A-Za-z]")
    if kind == "access_key":
        return value.rlike("[0-9]") & value.rlike("[A-Za-z]")
    return F.lit(True)


def _spans(kind: str) -> Column:
    """Matches of a kind as spans with their votes and shape."""
    parts = F.col(f"_{kind}")
    lengths = F.transform(parts["pieces"], F.length)
    inner = F.transform(parts["found"], F.length)
    total = lambda values: F.aggregate(values, F.lit(0).cast("long"), lambda a, b: a + b)

    def span(value: Column, i: Column) -> Column:
        start = total(F.slice(lengths, 1, i + 1)) + total(F.slice(inner, 1, i))
        before = F.right(F.get(parts["pieces"], i), F.lit(CONTEXT))
        vote = lambda holds, against: F.when(holds, 1).when(against, -1).otherwise(0)
        real = _format_holds(kind, value)
        digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
        return F.struct(
            F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"),
            vote(real, ~real).alias("format"), vote(value.rlike(KNOWN[kind]), F.lit(False)).alias("gazetteer"),
            vote(before.rlike(CUES[kind]), before.rlike(COUNTER_CUES)).alias("context"),
            F.floor(4 * digits / F.length(value)).cast("int").alias("digits"), F.least(F.floor(F.length(value) / 8), F.lit(4)).cast("int").alias("size"))

    return F.when(parts.isNotNull(), F.transform(parts["found"], span)).otherwise(F.array())


def propose(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` (null: empty) and the ``proposed`` spans of all kinds, ordered by kind and start."""
    rows = docs.withColumn("text", F.coalesce("text", F.lit("")))
    rows = rows.select("*", *(_matches(kind).alias(f"_{kind}") for kind in PATTERNS))
    kind = "array<struct<kind:string,start:bigint,end:bigint," + ",".join(f"{f}:int" for f in FEATURES) + ">>"
    spans = F.concat(*(_spans(kind_).cast(kind) for kind_ in PATTERNS))
    return rows.withColumn("proposed", spans).drop(*(f"_{kind_}" for kind_ in PATTERNS))


def estimate_labels(votes: np.ndarray, counts: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each vote pattern to be personal data, and each labeler's reliability.

    ``votes`` has a row per pattern with 1, -1 or 0 (no opinion) per labeler.
    Labelers are taken to err independently.
    """
    reliability, share = np.full(votes.shape[1], 0.8), 0.5
    for _ in range(rounds):
        weight = np.log(reliability / (1 - reliability))
        chance = 1 / (1 + np.exp(-(np.log(share / (1 - share)) + votes @ weight)))
        right = np.where(votes > 0, chance[:, None], 1 - chance[:, None]) * (votes != 0) * counts[:, None]
        cast = ((votes != 0) * counts[:, None]).sum(0)
        reliability = np.clip((right.sum(0) + 8) / (cast + 10), 0.55, 0.99)
        share = np.clip((chance @ counts + 1) / (counts.sum() + 2), 0.05, 0.95)
    return chance, reliability


def fit_classifier(features: np.ndarray, chance: np.ndarray, counts: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic weights (bias first) that reproduce soft labels, by Newton's method."""
    x = np.column_stack([np.ones(len(features)), features])
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        guess = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (counts * (guess - chance)) + ridge * weights
        curve = (x * (counts * guess * (1 - guess))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        weights -= np.linalg.solve(curve, slope)
    return weights


def train(docs: DataFrame) -> Callable[[Column], Column]:
    """Learn from all documents which proposed spans are personal data; returns the test of a span.

    Only counts by votes and shape leave Spark, at most a few thousand rows however large the corpus.
    """
    seen = (propose(docs.select("text")).select(F.explode("proposed").alias("span"))
            .groupBy(*(F.col(f"span.{f}").alias(f) for f in FEATURES)).agg(F.count(F.lit(1)).alias("spans")).collect())
    if not seen:
        return lambda span: span["format"] > 0
    features = np.array([[row[f] for f in FEATURES] for row in seen], float)
    counts = np.array([row["spans"] for row in seen], float)
    chance, _ = estimate_labels(features[:, : len(LABELERS)], counts)
    bias, *weights = fit_classifier(features, chance, counts / counts.sum() * 1000).tolist()
    return lambda span: sum((span[f] * w for f, w in zip(FEATURES, weights)), F.lit(bias)) >= 0


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with its ``text`` (null: empty) and ``spans``: kind, start and end by kind and start.

    Values of the exact kinds count whenever their format holds; on other proposals
    the trained classifier alone decides, with the format as one vote.  All other columns stay; a column
    ``spans`` or ``proposed`` of the input is replaced.
    """
    docs = docs.drop("spans", "proposed")
    real = train(docs)
    exact = lambda span: span["kind"].isin(*EXACT)
    wanted = F.filter("proposed", lambda span: F.when(exact(span), span["format"] > 0).otherwise(real(span)))
    spans = F.transform(wanted, lambda span: F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end")))
    return propose(docs).withColumn("spans", spans).drop("proposed")


def redact(found: DataFrame) -> DataFrame:
    """Replace every span of ``text`` by its kind in brackets and drop ``spans``; of overlapping spans the first names the gap."""
    ordered = F.array_sort(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    rows = found.withColumn("_spans", ordered)
    done = lambda i: F.coalesce(F.array_max(F.slice(F.col("_spans.end"), 1, i)), F.lit(0).cast("long"))
    text = lambda start, size: F.substr("text", (start + 1).cast("int"), F.greatest(size, F.lit(0)).cast("int"))
    piece = lambda s, i: F.concat(text(done(i), s["start"] - done(i)), F.when(s["start"] >= done(i), F.concat(F.lit("["), s["kind"], F.lit("]"))).otherwise(""))
    last = done(F.size("_spans"))
    clean = F.concat(F.array_join(F.transform("_spans", piece), ""), text(last, F.length("text") - last))
    return rows.withColumn("text", F.when(F.size("_spans") > 0, clean).otherwise(F.col("text"))).drop("_spans", "spans")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts of the exact kinds, a digest of their spans, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents").select("doc_id", "text"))
    of = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    shown = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    exact = F.filter("spans", lambda s: s["kind"].isin(*EXACT))
    return found.select("doc_id", *map(of, EXACT), F.sha2(shown(exact), 256).alias("base_sha256"), shown(F.col("spans")).alias("spans"))
