"""Personal data: certain patterns, and doubtful spans decided by weak supervision.

Mail addresses, IP addresses, card and international phone numbers are certain.  Local phone numbers, national
ids and titled names are candidates: a pattern, a gazetteer and a context labeler vote on each.  Expectation
maximisation over the vote patterns estimates how reliable each labeler is, and its posteriors train a naive
Bayes classifier on votes and span features, which makes the decision.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telemetra.llm import spans
from telemetra.session import materialize

KINDS = ["email", "ip", "card", "phone"]
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

CANDIDATES = {
    "local_phone": r"(?<![0-9A-Za-z+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-])",
    "national_id": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z-])",
    "person": r"(?<![A-Za-z])(?:Mr|Mrs|Ms|Dr|Prof)\.? \p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?",
}
# Usual written forms of each candidate kind.
STRICT = r"^(?:\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}-[0-9]{3}-[0-9]{4}|(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}|(?:Mr|Mrs|Ms|Dr|Prof)\.? \p{Lu}\p{Ll}+ \p{Lu}\p{Ll}+)$"
# Frequent given names.
GIVEN_NAMES = [
    "Ana", "Anna", "Carlos", "Claire", "David", "Elena", "Emma", "Hans", "Jean", "John", "Jose", "Juan", "Julia", "Karl", "Laura",
    "Louis", "Maria", "Marie", "Mary", "Michael", "Paul", "Peter", "Pierre", "Robert", "Sarah", "Sofia", "Thomas", "William",
]
# Numbers printed in manuals and forms as examples.
SAMPLE_NUMBERS = ["123-45-6789", "078-05-1120", "219-09-9999", "123-456-7890", "(123) 456-7890", "000-000-0000"]
# Words shortly before a span that speak for or against personal data.
FOR = r"(?i)\b(?:phone|tel|call|mobile|cell|fax|contact|ssn|social security|name|patient|employee|customer|signed|dear)\b"
AGAINST = r"(?i)\b(?:isbn|version|order|invoice|part|serial|model|figure|page|section|chapter|street|example)\b"
LABELERS = ["pattern", "gazetteer", "context"]


def base_spans(text: Column) -> Column:
    """Spans of the four certain kinds, by kind, then start."""
    digits = lambda s: F.regexp_replace(s["value"], "[^0-9]", "")
    counted = lambda s, low, high: F.length(digits(s)).between(low, high)
    byte = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.concat(
        spans.find(text, "email", EMAIL, F.contains(text, F.lit("@"))),
        F.filter(spans.find(text, "ip", IP), lambda s: s["value"].rlike(rf"^{byte}(?:\.{byte}){{3}}$")),
        F.filter(spans.find(text, "card", CARD), lambda s: counted(s, 13, 19) & F.call_function("luhn_check", digits(s))),
        F.filter(spans.find(text, "phone", PHONE, F.contains(text, F.lit("+"))), lambda s: counted(s, 9, 15)),
    )


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _voted(blocks: Column, span: Column) -> Column:
    """A candidate with the labelers' votes (1 for, -1 against, 0 none) and the features of the classifier."""
    value = span["value"]
    before = spans.part(blocks, F.greatest(span["start"] - 40, F.lit(0)), F.least(span["start"], F.lit(40)))
    votes = [
        _vote(value.rlike(STRICT), value.rlike(r"[0-9]{3}\.[0-9]{3} |^(?:000|666|9)[0-9]*-[0-9]{2}-")),
        _vote(F.arrays_overlap(F.split(value, " "), F.lit(GIVEN_NAMES)), F.array_contains(F.lit(SAMPLE_NUMBERS), value)),
        _vote(before.rlike(FOR), before.rlike(AGAINST)),
    ]
    named = [F.concat(F.lit(f"{name}="), vote.cast("string")) for name, vote in zip(LABELERS, votes)]
    shape = [F.concat(F.lit("kind="), span["kind"]), F.concat(F.lit("length="), F.least(F.length(value), F.lit(40)).cast("string")), F.concat(F.lit("line_start="), before.rlike(r"(?:^|\n)\s*$").cast("string"))]
    return F.struct(F.array(*votes).alias("votes"), F.array(*named, *shape).alias("features"), span.alias("span"))


def estimate_reliability(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """Probability that a span with these votes is personal data.

    Votes count as independent given the truth.  Starts from the majority; each labeler's rates of every vote
    on true and on false spans are then re-estimated until ``rounds`` are over.
    """
    belief = {votes: 1 / (1 + math.exp(-1.5 * sum(votes))) for votes in patterns}
    for _ in range(rounds):
        mass = [sum(n * (belief[v] if true else 1 - belief[v]) for v, n in patterns.items()) for true in (0, 1)]
        prior = (mass[1] + 1) / (sum(mass) + 2)
        odds = {}
        for votes in patterns:
            odds[votes] = math.log(prior / (1 - prior))
            for at, vote in enumerate(votes):
                # A vote is assumed to lean the right way: two made-up spans agree with it.
                rate = [(sum(n * (belief[v] if true else 1 - belief[v]) for v, n in patterns.items() if v[at] == vote) + 1 + 2 * (vote == 2 * true - 1)) / (mass[true] + 5) for true in (0, 1)]
                odds[votes] += math.log(rate[1] / rate[0])
        belief = {votes: 1 / (1 + math.exp(-max(-30.0, min(30.0, o)))) for votes, o in odds.items()}
    return belief


def train(candidates: DataFrame) -> Callable[[Column], Column]:
    """The span classifier: log odds from an array of features.  Without candidates it accepts none.

    Only counts per vote pattern (27 at most) and per feature value reach the driver.
    """
    counts = {tuple(r["votes"]): r["count"] for r in candidates.groupBy("votes").count().collect()}
    if not counts:
        return lambda features: F.lit(-1.0)
    belief = estimate_reliability(counts)
    true = F.coalesce(*(F.when(F.col("votes") == F.lit(list(v)), F.lit(p)) for v, p in belief.items()))
    sums = candidates.select(F.explode("features").alias("feature"), true.alias("p")).groupBy("feature").agg(F.sum("p").alias("yes"), F.sum(1 - F.col("p")).alias("no")).collect()
    yes = sum(n * belief[v] for v, n in counts.items())
    no = sum(counts.values()) - yes
    weight = {r["feature"]: math.log((r["yes"] + 1) / (yes + 2)) - math.log((r["no"] + 1) / (no + 2)) for r in sums}
    table = F.create_map(*(F.lit(x) for item in sorted(weight.items()) for x in item))
    return lambda features: F.aggregate(features, F.lit(math.log((yes + 1) / (no + 1))), lambda total, f: total + F.coalesce(table[f], F.lit(0.0)))


def scan(docs: DataFrame) -> DataFrame:
    """Every document's doc_id, ``base`` spans and all ``found`` spans.  A null text is empty."""
    found = F.concat(*(spans.apart(spans.find(F.col("text"), kind, pattern), F.col("base")) for kind, pattern in CANDIDATES.items()))
    needed = F.when(F.size("found") > 0, spans.blocks(F.col("text")))
    bound = F.struct(F.col("found"), needed.alias("blocks"))
    read = (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .select("doc_id", "text", base_spans(F.col("text")).alias("base"))
        .select("doc_id", "text", "base", found.alias("found"))
        .select("doc_id", "base", F.transform(F.array(bound), lambda b: F.transform(b["found"], lambda s: _voted(b["blocks"], s)))[0].alias("candidates"))
    )
    read = materialize(read)
    odds = train(read.select(F.inline("candidates")))
    more = F.transform(F.filter("candidates", lambda c: odds(c["features"]) > 0), lambda c: c["span"])
    return read.select("doc_id", "base", F.concat("base", more).alias("found"))
