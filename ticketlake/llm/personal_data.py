"""Personal data in texts, by weak supervision over built-in Spark functions.

Candidates are all matches of the patterns below. Labelers vote on each one: the
pattern's own check (octets, Luhn, digit count), a gazetteer (top-level domains,
reserved networks, card issuers, calling codes), the words before it, and what
touches it. Expectation-maximisation over the counts of vote combinations estimates
how reliable each labeler is without any labels. The resulting probabilities
train a naive Bayes classifier on the shape and surroundings of spans.

Matches that pass their own check are always reported. The classifier adds
spans that fail it but look like personal data, such as a mistyped card number
after the word "card". Texts are processed whole; a null text is empty.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticketlake.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Possessive quantifiers and look-behinds keep the matches of the plain patterns
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+    ip [0-9]+(\.[0-9]+){3}
#   card [0-9]([ -]?[0-9])+                                      phone \+[0-9][ ().0-9-]+[0-9]
# while long runs of letters or digits take linear time and no stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Forms that only the classifier can admit: national phone numbers and addresses written to evade harvesters.
LOOSE_PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]++)++",
    "phone": r"(?<![0-9+.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: What a text must contain for a pattern to be tried.
NEEDS = {"email": "(?:@|[\\[(]at[\\])])", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": "[0-9]"}

OCTETS = r"^0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])(?:\.0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])){3}$"
GAZETTEERS = {
    "email": r"(?i)\.(?:com|org|net|edu|gov|io|info|biz|eu|uk|de|fr|es|it|nl|ch|at|be|pt|pl|se|us|ca|au|jp|cn|in|br|mx)$",
    "ip": r"^(?!0\.|10\.|127\.|169\.254\.|172\.(?:1[6-9]|2[0-9]|3[01])\.|192\.168\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|3[068]|6011|65|62|35)",
    "phone": r"^(?:\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
}
CUES = {
    "email": r"(?i)(?:e-?mail|mail|contact|write|correo|courriel|kontakt)\W*(?:\w+\W+){0,2}$",
    "ip": r"(?i)(?:\bip|host|server|address|login|from)\W*(?:\w+\W+){0,2}$",
    "card": r"(?i)(?:card|visa|credit|payment|karte|carte|tarjeta)\W*(?:\w+\W+){0,2}$",
    "phone": r"(?i)(?:phone|tel|call|mobile|fax|telefon|t[eé]l[eé]phone|tel[eé]fono)\W*(?:\w+\W+){0,2}$",
}
COUNTER_CUES = r"(?i)(?:version|release|isbn|order|invoice|serial|build|section|id|no|nr|#|=)\W*$"
#: Characters before a span that labelers see, and matches placed at a time.
CONTEXT = 40
BLOCK = 500
LABELERS = 4
ROUNDS = 25


def located(frame: DataFrame, text: str, pattern: str, name: str, applies: Column, shortest: int = 1) -> DataFrame:
    """Adds ``name``: the pattern's matches of at least ``shortest`` characters, left to right.

    Each has its ``start`` in code points, its ``value``, the ``CONTEXT`` characters before it and the one after it.
    Matches are placed in blocks, and blocks one after the other, so a text with many matches takes little more than linear time.
    """
    none = F.array().cast("array<string>")
    frame = frame.withColumn("_found", F.when(applies, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none))
    frame = frame.withColumn("_gaps", F.when(F.size("_found") > 0, F.split(text, pattern, -1)).otherwise(none))
    ahead = F.zip_with(F.slice("_gaps", 2, F.size("_gaps")), F.slice("_found", 2, F.size("_gaps")), lambda gap, value: F.left(F.concat(gap, F.coalesce(value, F.lit(""))), F.lit(1)))
    pieces = F.zip_with(F.zip_with("_gaps", "_found", lambda gap, value: F.struct(gap.alias("gap"), value.alias("value"))), ahead, lambda piece, after: F.struct(piece["gap"].alias("gap"), piece["value"].alias("value"), after.alias("after")))
    frame = frame.withColumn("_pieces", F.slice(pieces, 1, F.size("_found")))
    spans = "array<struct<start:int,value:string,before:string,after:string>>"

    def place(state: Column, piece: Column) -> Column:
        before = F.right(F.concat(state["before"], piece["gap"]), F.lit(CONTEXT))
        start = state["at"] + F.length(piece["gap"])
        span = F.struct(start.alias("start"), piece["value"].alias("value"), before.alias("before"), piece["after"].alias("after"))
        return F.struct(
            (start + F.length(piece["value"])).alias("at"),
            F.right(F.concat(before, piece["value"]), F.lit(CONTEXT)).alias("before"),
            F.when(F.length(piece["value"]) >= shortest, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    def block(first: Column) -> Column:
        # Each piece has a character at least, so this many of those before the block hold its context.
        known = F.slice("_pieces", F.greatest(first - CONTEXT, F.lit(1)), F.least(first - 1, F.lit(CONTEXT)))
        context = F.right(F.array_join(F.transform(known, lambda piece: F.concat(piece["gap"], piece["value"])), ""), F.lit(CONTEXT))
        empty = F.struct(F.lit(0).alias("at"), context.alias("before"), F.array().cast(spans).alias("spans"))
        return F.aggregate(F.slice("_pieces", first, F.lit(BLOCK)), empty, place)

    def append(state: Column, placed: Column) -> Column:
        moved = F.transform(placed["spans"], lambda span: F.struct((span["start"] + state["at"]).alias("start"), span["value"].alias("value"), span["before"].alias("before"), span["after"].alias("after")))
        return F.struct((state["at"] + placed["at"]).alias("at"), F.concat(state["spans"], moved).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))
    blocks = F.transform(F.sequence(F.lit(1), F.size("_pieces"), F.lit(BLOCK)), block)
    return frame.withColumn(name, F.when(F.size("_pieces") > 0, F.aggregate(blocks, nothing, append, lambda state: state["spans"])).otherwise(nothing["spans"])).drop("_found", "_gaps", "_pieces")


def luhn(digits: Column) -> Column:
    """Whether a string of up to 19 digits has a valid check digit."""
    padded, total = F.lpad(digits, 19, "0"), F.lit(0)
    for place in range(19):
        digit = F.substring(padded, place + 1, 1).cast("int")
        total = total + (digit if place % 2 == 0 else F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit))
    return total % 10 == 0


def passes(kind: str, value: Column) -> Column:
    """The kind's own check of a match."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(OCTETS)
    if kind == "card":
        return F.length(digits).between(13, 19) & luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def judged(spans: Column, kind: str, strict: bool) -> Column:
    """Located matches of one pattern as candidates, with the labelers' votes and the classifier's features."""

    def judge(span: Column) -> Column:
        value, start, end = span["value"], span["start"], span["start"] + F.length(span["value"])
        before, after = span["before"], span["after"]
        certain = passes(kind, value) if strict else F.lit(False)
        apart = ~before.rlike(r"[\p{L}\p{N}=_/-]$") & ~after.rlike(r"[\p{L}\p{N}_/]")
        cue = F.when(before.rlike(CUES[kind]), 1).when(before.rlike(COUNTER_CUES), -1).otherwise(0)
        known = value.rlike(GAZETTEERS[kind])
        votes = F.array(F.when(certain, 1).otherwise(-1 if strict else 0), F.when(known, 1).otherwise(-1), cue, F.when(apart, 1).otherwise(-1))
        shape = F.regexp_replace(F.regexp_replace(value, "[^0-9]+", "-"), "[0-9]+", "9")
        features = F.array(
            F.concat(F.lit("digits "), F.least(F.length(F.regexp_replace(value, "[^0-9]", "")), F.lit(20)).cast("string")),
            F.concat(F.lit("shape "), F.substring(shape, 1, 8)),
            F.concat(F.lit("cue "), cue.cast("string")),
            F.concat(F.lit("apart "), apart.cast("string")),
            F.concat(F.lit("known "), known.cast("string")),
        )
        return F.struct(F.lit(KINDS.index(kind)).alias("kind"), start.alias("start"), end.alias("end"), certain.alias("certain"), votes.alias("votes"), features.alias("features"))

    return F.transform(spans, judge)


def with_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` plus ``candidates``: array of kind, start, end, certain, votes (-1, 0, 1 per labeler) and features.

    Null and empty texts have none. A column of that name is replaced.
    """
    frame = docs.withColumn("_text", F.coalesce(text, F.lit("")))
    parts = {}
    for kind in KINDS:
        for strict, pattern in ((True, PATTERNS[kind]), (False, LOOSE_PATTERNS.get(kind))):
            if pattern is not None:
                name = f"_{kind}_{'strict' if strict else 'loose'}"
                # Digit runs too short for a card are ordinary numbers.
                frame = located(frame, "_text", pattern, name, F.col("_text").rlike(NEEDS[kind]), 13 if kind == "card" else 1)
                parts[name] = judged(F.col(name), kind, strict)
    return frame.withColumn("candidates", F.concat(*parts.values())).drop("_text", *parts)


@dataclass(frozen=True)
class SpanModel:
    """Log odds of each kind, and what each feature of a span adds to them."""

    base: dict[int, float]
    weights: dict[str, float]

    def admits(self, span: Column) -> Column:
        """Whether a candidate is reported."""
        if not self.base:
            return span["certain"]
        base = F.create_map(*(F.lit(x) for pair in self.base.items() for x in pair))
        weights = F.create_map(*(F.lit(x) for pair in self.weights.items() for x in pair))
        odds = F.aggregate(span["features"], F.coalesce(base[span["kind"]], F.lit(-1.0)), lambda total, feature: total + F.coalesce(weights[F.concat(span["kind"].cast("string"), F.lit(" "), feature)], F.lit(0.0)))
        return span["certain"] | (odds > 0)


def reliabilities(votes: DataFrame) -> DataFrame:
    """Expectation-maximisation over (kind, votes, n): adds ``chance``, the probability that such a candidate is real.

    Each labeler is right with its own probability. There are at most 81 vote
    combinations a kind, whatever the corpus, so the rounds run as one fold over them.
    """
    start = F.struct(F.lit(0.5).alias("prior"), F.array_repeat(F.lit(0.75), LABELERS).alias("right"))

    def chance(state: Column, row: Column) -> Column:
        odds = F.log(state["prior"] / (1 - state["prior"]))
        for i in range(LABELERS):
            odds = odds + row["votes"][i] * F.log(state["right"][i] / (1 - state["right"][i]))
        return 1 / (1 + F.exp(-odds))

    def total(rows: Column, value) -> Column:
        return F.aggregate(rows, F.lit(0.0), lambda acc, row: acc + value(row))

    def improve(state: Column, _: Column) -> Column:
        rows = F.transform("rows", lambda row: F.struct(row["votes"].alias("votes"), row["n"].alias("n"), chance(state, row).alias("p")))
        right = []
        for i in range(LABELERS):
            agreed = total(rows, lambda r: F.when(r["votes"][i] == 1, r["n"] * r["p"]).when(r["votes"][i] == -1, r["n"] * (1 - r["p"])).otherwise(0.0))
            voted = total(rows, lambda r: F.abs(r["votes"][i]) * r["n"] * 1.0)
            # A few imagined right votes keep labelers better than chance and away from certainty.
            right.append(F.greatest((agreed + 3) / (voted + 4), F.lit(0.55)))
        prior = (total(rows, lambda r: r["n"] * r["p"]) + 1) / (total(rows, lambda r: r["n"] * 1.0) + 2)
        return F.struct(prior.alias("prior"), F.array(*right).alias("right"))

    grouped = votes.groupBy("kind").agg(F.collect_list(F.struct("votes", "n")).alias("rows"))
    fitted = grouped.withColumn("state", F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, improve))
    return fitted.select("kind", "state", F.explode("rows").alias("row")).select("kind", "row.votes", "row.n", chance(F.col("state"), F.col("row")).alias("chance"))


def fit(candidates: DataFrame) -> SpanModel:
    """Train the span classifier on the column ``candidates`` of a corpus. Without candidates it admits only certain spans."""
    counts = candidates.select(F.explode("candidates").alias("c")).groupBy("c.kind", "c.votes", "c.features").agg(F.count("*").alias("n"))
    chances = reliabilities(counts.groupBy("kind", "votes").agg(F.sum("n").alias("n"))).drop("n")
    soft = counts.join(chances, ["kind", "votes"]).select("kind", F.explode(F.concat("features", F.array(F.lit("")))).alias("feature"), (F.col("n") * F.col("chance")).alias("real"), (F.col("n") * (1 - F.col("chance"))).alias("false"))
    # Features are cut to a few values each, so the model has some hundred rows at any corpus size.
    rows = soft.groupBy("kind", "feature").agg(F.sum("real").alias("real"), F.sum("false").alias("false")).select("kind", "feature", F.log((F.col("real") + 1) / (F.col("false") + 1)).alias("odds")).collect()
    base = {r.kind: r.odds for r in rows if not r.feature}
    return SpanModel(base, {f"{r.kind} {r.feature}": r.odds - base[r.kind] for r in rows if r.feature})


def reported(model: SpanModel) -> Column:
    """The spans to report, from ``candidates``: certain ones, and admitted ones that overlap none of those."""
    certain = F.filter("candidates", lambda c: c["certain"])
    added = F.filter("candidates", lambda c: ~c["certain"] & model.admits(c) & ~F.exists(certain, lambda o: (o["start"] < c["end"]) & (c["start"] < o["end"])))
    return F.array_sort(F.transform(F.concat(certain, added), lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))))


def as_text(spans: Column) -> Column:
    """``kind:start:end``, comma-joined."""
    names = F.array(*(F.lit(kind) for kind in KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with each span of personal data replaced by its kind in brackets, all columns as they were.

    Overlapping spans become one, named after the first. Null texts stay null.
    """
    spark = docs.sparkSession
    model = fit(materialize(spark, with_candidates(docs.select(text), text).filter(F.size("candidates") > 0).select("candidates"), "candidates"))
    # As one struct, the document's own columns cannot clash with those added here.
    rows = docs.select(F.struct("*").alias("document"), F.col(text).alias("text"))
    frame = with_candidates(rows).withColumn("candidates", F.when(F.size("candidates") > 0, reported(model)))
    by_place = F.array_sort(F.transform("candidates", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def merge(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"), last["kind"].alias("kind"))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] > span["start"]), F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    frame = frame.withColumn("_spans", F.when(F.size("candidates") > 0, F.aggregate(by_place, F.array().cast("array<struct<start:int,end:int,kind:int>>"), merge)))
    names = F.array(*(F.lit(f"[{kind.upper()}]") for kind in KINDS))

    def piece(span: Column, i: Column) -> Column:
        begin = F.when(i > 0, F.get("_spans", i - 1)["end"]).otherwise(0)
        return F.concat(F.substring("text", begin + 1, span["start"] - begin), names[span["kind"]])

    rest = F.substring("text", F.element_at("_spans", -1)["end"] + 1, F.length("text"))
    clean = F.when(F.size("_spans") > 0, F.concat(F.array_join(F.transform("_spans", piece), ""), rest)).otherwise(F.col("text"))
    return frame.select(F.col("document").withField(f"`{text}`", clean).alias("document")).select("document.*")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the certain spans, and all spans reported."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = materialize(spark, with_candidates(docs).select("doc_id", "candidates"), "candidates")
    certain = F.array_sort(F.transform(F.filter("candidates", lambda c: c["certain"]), lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end"))))
    kinds = F.transform("certain", lambda span: span["kind"])
    counts = [(F.size("certain") - F.size(F.array_remove(kinds, i))).cast("long").alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    spans = found.withColumn("certain", certain).withColumn("spans", reported(fit(found)))
    return spans.select("doc_id", *counts, F.sha2(as_text(F.col("certain")), 256).alias("base_sha256"), as_text(F.col("spans")).alias("spans"))
