"""Find and redact personal data with column expressions only.

Rules find what is certain: e-mail and IP addresses, card numbers with a right check
digit, and international phone numbers.  What the rules miss (numbers that run into
each other, credentials) is left to a model: wide patterns propose spans, which may
overlap, and boosted trees weigh their format and their surroundings.  The trees learn
from candidates the rules decide, and a threshold is set on held-out ones.  The fitted
trees become one column expression, so a text is read, judged and redacted in place,
without a join.  Spans count code points from 0 with an exclusive end.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.storage import stage

KINDS = ["email", "ip", "card", "phone", "secret"]
#: Rules by kind.  A match starts where a run of its characters does, or where the last match ended.
RULES = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A phone number of so many groups of digits after its first.
PHONE = r"(?:\+|(?<![0-9+]))(?:\([0-9]{2,4}\)|[0-9]{1,4})(?:[\x20.-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})){%s}(?![0-9])"
#: Wide patterns of the kinds that rules can miss, and patterns of shorter matches at the same place.
PROPOSALS = [
    ("phone", PHONE % "2,4", [PHONE % "3", PHONE % "2"]),
    ("card", r"(?<![0-9])[0-9]{4}(?:[\x20-]?[0-9]{4}){2}[\x20-]?[0-9]{2,7}(?![0-9])", []),
    ("secret", r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,40}[0-9])[A-Za-z0-9+/_-]{12,}", []),
]
CREDENTIAL = r"(?i)(?:pass|pwd|secret|token|key|auth)[a-z_]*[\"']?\s*[=:]\s*[\"']?$"
#: How keys of common services begin.
KEY_PREFIX = r"^(?:AKIA|ASIA|ghp_|sk-|xox[bp]-)"
CONTEXT = 24
#: Matches of a text that are gathered at a time.
PART = 128
PRECISION = 0.98

SPAN = "array<struct<first:int,last:int,kind:int>>"


def bound(value: Column, use) -> Column:
    """``use(value)`` with the value computed once; written twice into a lambda, it would be computed for each element."""
    return F.transform(F.array(value), use)[0]


def places(text: Column, pattern: str, overlapping: bool = False, keep=lambda value: F.lit(True)) -> Column:
    """Start, end and value of each match that passes ``keep``, from the lengths of the matches and of what lies between them.

    With ``overlapping``, a match may start within the one before it, and has the ``CONTEXT`` characters ``before`` it and the
    one ``after`` it.  Each step of a fold copies what the fold has gathered, so matches are gathered in parts of ``PART``:
    the first fold finds where each part begins, and a fold for each part its matches.
    """
    if overlapping:  # matches of no width, each with its value ahead; the text is padded as every value is read with one more character
        text, gaps, group = F.concat(F.lit(" "), text, F.lit("\n")), f"(?={pattern})", 1
        values = rf"(?=((?:{pattern})[\s\S]))"
    else:
        gaps, values, group = pattern, pattern, 0
    fields = ["first:int", "last:int", "value:string", *(["before:string", "after:string"] if overlapping else [])]
    none = lambda kind: F.expr(f"cast(array() as array<{kind}>)")
    pairs = F.arrays_zip(F.split(text, gaps, -1).alias("gap"), F.regexp_extract_all(text, F.lit(values), F.lit(group)).alias("value"))

    def after_gap(at: Column, pair: Column) -> Column:
        """The place after a gap, with the characters before it."""
        tail = [F.right(F.concat(at["tail"], pair["gap"]), F.lit(CONTEXT))] if overlapping else [F.lit("")]
        return F.struct((at["n"] + F.length(pair["gap"])).alias("n"), tail[0].alias("tail"))

    def after_match(at: Column, pair: Column) -> Column:
        return at if overlapping else F.struct((at["n"] + F.coalesce(F.length(pair["value"]), F.lit(0))).alias("n"), at["tail"].alias("tail"))

    def match(at: Column, value: Column) -> Column:
        size = F.length(value) - group
        columns = [at["n"], at["n"] + size, F.substring(value, F.lit(1), size) if overlapping else value, *([at["tail"], F.right(value, F.lit(1))] if overlapping else [])]
        return F.struct(*(c.alias(f.split(":")[0]) for c, f in zip(columns, fields)))

    def step(done: Column, pair: Column) -> Column:
        own = lambda at: F.when(pair["value"].isNotNull() & keep(pair["value"]), F.concat(done["found"], F.array(match(at, pair["value"])))).otherwise(done["found"])
        return bound(after_gap(done["at"], pair), lambda at: F.struct(after_match(at, pair).alias("at"), own(at).alias("found")))

    begin = F.struct(F.lit(-group).alias("n"), F.lit("").alias("tail"))
    passed = lambda part, at: F.aggregate(part, at, lambda at, pair: after_match(after_gap(at, pair), pair))
    starts = lambda parts: F.aggregate(
        parts,
        F.struct(begin.alias("at"), none("struct<n:int,tail:string>").alias("all")),
        lambda done, part: F.struct(passed(part, done["at"]).alias("at"), F.concat(done["all"], F.array(done["at"])).alias("all")),
        lambda done: done["all"],
    )
    found = lambda part, at: F.aggregate(part, F.struct(at.alias("at"), none(f"struct<{','.join(fields)}>").alias("found")), step, lambda done: done["found"])
    cut = lambda pairs: F.transform(F.sequence(F.lit(0), F.floor((F.size(pairs) - 1) / PART).cast("int")), lambda i: F.slice(pairs, i * PART + 1, F.lit(PART)))
    return bound(bound(pairs, cut), lambda parts: F.flatten(F.zip_with(parts, starts(parts), found)))


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of digits has a right check digit."""
    terms = F.transform(
        F.split(F.reverse(number), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d >= "5", 9).otherwise(0))
    )
    return F.aggregate(terms, F.lit(0), lambda total, d: total + F.coalesce(d, F.lit(0))) % 10 == 0


def valid(kind: str, value: Column) -> Column:
    n = F.length(digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(n.between(14, 19), luhn(digits(value))).otherwise(False)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def by_place(a: Column, b: Column) -> Column:
    """Order of spans: by start, kind and end."""
    return F.coalesce(*(F.when(a[k] != b[k], F.when(a[k] < b[k], -1).otherwise(1)) for k in ("first", "kind", "last")), F.lit(0))


def by_rules(text: Column) -> Column:
    """Spans of all rules, by start and kind."""
    found = []
    for kind, pattern in RULES.items():
        hits = places(text, pattern, keep=lambda value: valid(kind, value))
        spans = F.transform(hits, lambda m: F.struct(m["first"].alias("first"), m["last"].alias("last"), F.lit(KINDS.index(kind)).alias("kind")))
        found.append(F.when(F.contains(text, F.lit("@" if kind == "email" else "+")) if kind in ("email", "phone") else text.rlike("[0-9]"), spans))
    spans = F.concat(*(F.coalesce(f, F.expr(f"cast(array() as {SPAN})")) for f in found))
    return F.array_sort(spans, by_place)


def overlaps(a: Column, b: Column) -> Column:
    return (a["first"] < b["last"]) & (b["first"] < a["last"])


def traits(candidate: Column) -> list[Column]:
    """Format and surroundings of a candidate, as numbers."""
    value, before, after = candidate["value"], candidate["before"], candidate["after"]
    count = lambda chars: F.length(F.regexp_replace(value, f"[^{chars}]", "")).cast("double")
    is_true = lambda c: F.when(c, 1.0).otherwise(0.0)
    return [
        candidate["kind"].cast("double").alias("kind_number"),
        count("0-9").alias("digits"),
        count("a-z").alias("lower"),
        count("A-Z").alias("upper"),
        count(r"\x20().-").alias("separators"),
        is_true(F.startswith(value, F.lit("+"))).alias("plus"),
        is_true(F.when(F.length(digits(value)).between(14, 19), luhn(digits(value)))).alias("check_digit"),
        is_true(before.rlike(CREDENTIAL)).alias("credential"),
        is_true(value.rlike(KEY_PREFIX)).alias("key_prefix"),
        is_true(before.rlike("[A-Za-z0-9]$") | after.rlike("^[A-Za-z0-9]")).alias("joined"),
    ]


def proposals(text: Column, pattern: str, shorter: list[str]) -> Column:
    """All matches of a pattern, which may overlap, and their beginnings that match a pattern of ``shorter``."""
    found = places(text, pattern, overlapping=True)
    if not shorter:
        return found

    def own(m: Column) -> Column:
        begins = F.array_distinct(F.array(m["value"], *(F.regexp_extract(m["value"], f"^{p}", 0) for p in shorter)))
        after = lambda v: F.when(v == m["value"], m["after"]).otherwise(F.substring(m["value"], F.length(v) + 1, F.lit(1)))
        part = lambda v: F.struct(m["first"].alias("first"), (m["first"] + F.length(v)).alias("last"), v.alias("value"), m["before"].alias("before"), after(v).alias("after"))
        return F.transform(F.filter(begins, lambda v: v != ""), part)

    return F.flatten(F.transform(found, own))


def candidates(text: Column) -> Column:
    """Proposed spans, which may overlap, with their :func:`traits`."""
    found = []
    for kind, pattern, shorter in PROPOSALS:
        full = lambda m: F.struct(
            m["first"].alias("first"),
            m["last"].alias("last"),
            F.lit(KINDS.index(kind)).alias("kind"),
            m["value"].alias("value"),
            m["before"].alias("before"),
            m["after"].alias("after"),
        )
        found.append(F.transform(proposals(text, pattern, shorter), full))
    return F.when(text.rlike("[0-9]"), F.transform(F.concat(*found), lambda c: F.struct(c["first"], c["last"], c["kind"], *traits(c))))


@dataclass
class Model:
    """Trees as (weight, nested splits) over named traits, and the least score of a redaction."""

    trees: list[tuple[float, tuple | float]]
    threshold: float

    def score(self, candidate: Column) -> Column:
        def value(node: tuple | float) -> Column:
            if isinstance(node, float):
                return F.lit(node)
            name, limit, left, right = node
            return F.when(candidate[name] <= limit, value(left)).otherwise(value(right))

        return sum((F.lit(weight) * value(tree) for weight, tree in self.trees), F.lit(0.0))


def labelled_candidates(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often (``weight``) candidates of equal traits and ``label`` occur in all texts, apart for those ``held`` out.

    A candidate is right (1) if it equals a rule's finding or follows the name of a credential, and wrong (0) if it is part of
    another finding or of a word, or a card number with a wrong check digit.  All others, which are what the model is for, are left out.
    A hash of the text's beginning and the candidate's place holds out a third.
    """
    text = docs[text].cast("string")
    rows = docs.where(text.rlike("[0-9]")).select(text.alias("text")).select("text", by_rules(F.col("text")).alias("rules"), F.explode(candidates(F.col("text"))).alias("c"))
    same = F.exists("rules", lambda r: (r["first"] == F.col("c.first")) & (r["last"] == F.col("c.last")) & (r["kind"] == F.col("c.kind")))
    is_kind = lambda kind: F.col("c.kind") == KINDS.index(kind)
    wrong = F.exists("rules", lambda r: overlaps(r, F.col("c"))) | (F.col("c.joined") == 1) | is_kind("card") & (F.col("c.check_digit") == 0)
    secret = is_kind("secret")
    label = F.when(same | secret & (F.col("c.credential") + F.col("c.key_prefix") > 0), 1.0).when(wrong | secret, 0.0)
    draw = F.xxhash64(F.substring("text", 1, 200), "c.first", "c.last", "c.kind")
    rows = rows.select(label.alias("label"), (F.pmod(draw, F.lit(3)) == 0).alias("held"), "c.*").drop("first", "last", "kind").where("label is not null")
    return rows.groupBy(*rows.columns).agg(F.count("*").cast("double").alias("weight"))


def train(docs: DataFrame, text: str = "text", precision: float = PRECISION) -> Model | None:
    """Fit trees on all :func:`labelled_candidates` but the held-out ones.

    The threshold is the least score above which a share of ``precision`` of the held-out third is right.  Without both
    right and wrong candidates there is no model (None).
    """
    rows = labelled_candidates(docs, text)
    names = [c for c in rows.columns if c not in ("label", "held", "weight")]
    rows = VectorAssembler(inputCols=names, outputCol="traits").transform(stage(rows, "labelled-spans"))
    learn = rows.where("not held")
    sizes = [r["count"] for r in learn.groupBy("label").count().collect()]
    if len(sizes) < 2:
        return None
    # Spark looks for splits in 10,000 rows, or in the square of the number of bins if that is more: let it be all rows.
    bins = 32 if sum(sizes) <= 10_000 else math.isqrt(sum(sizes)) + 1
    fitted = GBTClassifier(featuresCol="traits", labelCol="label", weightCol="weight", maxBins=bins, maxDepth=4, maxIter=12, stepSize=0.3, seed=1).fit(learn)

    def nodes(node) -> tuple | float:
        if node.subtreeDepth() == 0:
            return float(node.prediction())
        return names[node.split().featureIndex()], float(node.split().threshold()), nodes(node.leftChild()), nodes(node.rightChild())

    trees = [(float(w), nodes(t._call_java("rootNode"))) for w, t in zip(fitted.treeWeights, fitted.trees)]
    model, right, total, threshold = Model(trees, 0.0), 0, 0, 0.0
    score = F.round(model.score(F.struct(*names)), 2).alias("score")
    scores = rows.where("held").groupBy(score).agg(F.sum(F.col("label") * F.col("weight")).alias("right"), F.sum("weight").alias("n"))
    for row in scores.orderBy(F.desc("score")).collect():  # scores lie within a few units of 0, so there are some hundred at most
        right, total = right + row["right"], total + row["n"]
        if right >= precision * total:
            threshold = row["score"] - 0.005
    return Model(trees, max(threshold, 0.0))


def spans(text: Column, model: Model | None) -> tuple[Column, Column]:
    """Spans of the rules, and with them those the model adds: by falling score, each that overlaps none found before."""
    rules = by_rules(text)
    if model is None:
        return rules, rules
    judged = F.transform(F.coalesce(candidates(text), F.expr("array()")), lambda c: F.struct(model.score(c).alias("score"), (c["last"] - c["first"]).alias("size"), c["first"], c["last"], c["kind"]))
    judged = F.sort_array(F.filter(judged, lambda c: c["score"] >= model.threshold), asc=False)

    def add(taken: Column, c: Column) -> Column:
        own = F.array(F.struct(c["first"].alias("first"), c["last"].alias("last"), c["kind"].alias("kind")))
        return F.when(F.exists(taken, lambda t: overlaps(t, c)), taken).otherwise(F.concat(taken, own))

    return rules, F.array_sort(F.aggregate(judged, rules, add), by_place)


def redacted(text: Column, found: Column) -> Column:
    """The text with each span, or run of overlapping spans, replaced by its first kind in capitals and brackets."""
    names = F.array(*(F.lit(f"[{k.upper()}]") for k in KINDS))
    begin = F.struct(F.lit(0).alias("at"), F.expr("cast(array() as array<string>)").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        piece = F.array(F.substring(text, done["at"] + 1, span["first"] - done["at"]), names[span["kind"]])
        return F.struct(F.greatest(done["at"], span["last"]).alias("at"), F.when(span["first"] < done["at"], done["parts"]).otherwise(F.concat(done["parts"], piece)).alias("parts"))

    rest = lambda done: F.concat(F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.length(text)))
    return F.when(F.size(found) == 0, text).otherwise(F.aggregate(found, begin, step, rest))


def find_personal_data(docs: DataFrame, model: Model | None, text: str = "text") -> DataFrame:
    """All columns with ``rule_spans`` and ``spans``; :func:`redacted` turns the latter into clean text.

    A null or empty text has no spans.
    """
    own = F.coalesce(docs[text].cast("string"), F.lit(""))
    rules, found = spans(own, model)
    return docs.withColumns({"rule_spans": rules, "spans": found})
