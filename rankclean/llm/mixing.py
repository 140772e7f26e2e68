"""Mixing documents to target token shares by soft domain membership, in DataFrame operations only.

A logistic classifier learned from a labelled table gives every document a
chance of belonging to each domain. Projected-gradient least squares then fits
a rate for each document, so that the expected tokens of every domain meet
their targets. Rates depend on the chances only, which are kept in whole
percents, so each step sums over a table of bounded size.
"""

from __future__ import annotations

import logging
import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankclean.llm.storage import Workspace

WORD_BUCKETS = 1 << 16
PENALTY = 0.0005
ITERATIONS = 60
#: Labelled documents to learn from, about so many, drawn by a hash of their id.
TRAINING_DOCUMENTS = 20_000
STEPS = 24
STEP_SIZE = 0.7
#: A share this far from its target counts as missed.
CLOSE = 0.01
log = logging.getLogger(__name__)


def _parts(text: str) -> Column:
    """A text's lower-case words, each mark opening a new one."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+|(?=[^\w\s])")


def domain_chances(docs: DataFrame, labelled: DataFrame, domains: list[str], workspace: Workspace,
                   rows: int = TRAINING_DOCUMENTS) -> DataFrame:
    """doc_id, tokens (words and marks) and, for each domain, the chance in whole percents that a document is of it.

    ``labelled`` has doc_id and domain. Only domains with labelled documents
    get a chance; without any labels the first domain gets all of it.
    """
    known = labelled.where(F.col("domain").isin(domains)).select(
        "doc_id", (F.array_position(F.array(*map(F.lit, domains)), F.col("domain")) - 1).alias("label"))
    share = min(1.0, rows / max(1, known.count()))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    words = HashingTF(inputCol="parts", outputCol="features", numFeatures=WORD_BUCKETS, binary=True)
    sample = workspace.store(words.transform(
        docs.join(drawn, "doc_id").select("label", _parts("text").alias("parts"))).drop("parts"), "sample")
    labels = sorted(row[0] for row in sample.select("label").distinct().collect())
    all_docs = docs.select("doc_id", _parts("text").alias("parts")).withColumn("tokens", F.size("parts").cast("long"))
    if len(labels) < 2:
        sure = labels[0] if labels else 0
        return all_docs.select("doc_id", "tokens", *(
            F.lit(100 if k == sure else 0).alias(f"percent_{d}") for k, d in enumerate(domains)))
    # The absolute penalty leaves weights to the few words that mark a domain, not to those of one much-copied text.
    model = LogisticRegression(family="multinomial", regParam=PENALTY, elasticNetParam=1.0, standardization=False,
                               maxIter=ITERATIONS).fit(sample)
    chances = vector_to_array("probability")
    return model.transform(words.transform(all_docs)).select("doc_id", "tokens", *(
        F.round(100 * F.coalesce(F.get(chances, F.lit(k)), F.lit(0.0))).cast("int").alias(f"percent_{d}")
        for k, d in enumerate(domains)))


def _rate(domains: list[str], steps: list[list[float]], highest: float) -> Column:
    """A document's rate after the given gradient steps, each projected to 0 to ``highest``.

    The steps are one array that each row folds, so the expression stays as small however many there are.
    """
    if not steps:
        return F.lit(1.0)
    percents = F.array(*(F.col(f"percent_{d}") for d in domains))

    def after(rate: Column, step: Column) -> Column:
        push = F.aggregate(F.zip_with(percents, step, lambda p, g: p * g / 100), F.lit(0.0), lambda x, y: x + y)
        return F.greatest(F.lit(0.0), F.least(F.lit(highest), rate - push))

    return F.aggregate(F.lit(steps), F.lit(1.0), after)


def mix_to_targets(docs: DataFrame, labelled: DataFrame, targets: dict[str, float], workspace: Workspace,
                   highest: float = math.inf) -> DataFrame:
    """Fit a rate from 0 to ``highest`` for each document of ``docs`` (doc_id, text), to meet ``targets``.

    ``targets`` maps each domain of ``labelled`` (doc_id, domain) to its share
    of the tokens of the mixture. The mixture is as large as the first domain
    allows when each of its documents is used once. Documents of scarcer
    domains are used more than once; a ``highest`` rate limits that, and may
    leave such a domain short of its target, as does a domain that no document
    belongs to. Shares that miss their targets are logged as a warning. Null and empty texts have one
    empty token; other columns are ignored, and an empty table gives no rows.

    Returns doc_id, tokens, percent_<domain>, rate, and copies, how often the
    document is used: the rate rounded up or down by a hash of its id.
    """
    domains = list(targets)
    chances = workspace.store(domain_chances(docs, labelled, domains, workspace), "chances")
    percents = [f"percent_{d}" for d in domains]
    cells = workspace.store(chances.groupBy(percents).agg(F.sum("tokens").alias("tokens")), "cells")

    def expected(steps: list[list[float]]) -> list[float]:
        rated = F.col("tokens") * _rate(domains, steps, highest) / 100
        return [x or 0.0 for x in cells.agg(*(F.sum(rated * F.col(p)) for p in percents)).first()]

    at_first = expected([])
    size = at_first[0] / targets[domains[0]]
    steps: list[list[float]] = []
    now = at_first
    for _ in range(STEPS):
        steps.append([STEP_SIZE * (x - size * targets[d]) / max(start, 1.0) for d, x, start in zip(domains, now, at_first)])
        now = expected(steps)
    missed = {d: round(x / sum(now), 4) for d, x in zip(domains, now) if sum(now) and abs(x / sum(now) - targets[d]) > CLOSE}
    if missed:
        log.warning("The documents cannot meet the target shares %s; reached: %s", targets, missed)
    rated = chances.withColumn("rate", _rate(domains, steps, highest))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("copies", F.floor(F.col("rate") + chance).cast("int"))
