"""Mix sources to target weights by Poisson replication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.common import free_name

#: Up to so many sources, their rates are sent to every executor; beyond it they are joined by shuffling.
BROADCAST_SOURCES = 100_000


def repetition_rates(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7,
                     size: float = 1.0) -> DataFrame:
    """Per source: ``source``, ``documents``, and ``rate``, the mean number of copies of each of its documents.

    ``weights`` names the share of each source in the mixture; sources it does not
    name get none. Without it, a source's share is its document count to the power
    ``exponent``, which lifts small sources. The mixture has ``size`` times as many
    documents as the input, on average. Null is a source of its own.
    """
    counts = docs.groupBy("source").agg(F.count("*").alias("documents"))
    if weights is None:
        share = F.pow("documents", F.lit(exponent))
    else:
        named = F.create_map(*[F.lit(x) for kv in weights.items() for x in kv]) if weights else F.lit(None)
        share = F.coalesce(F.element_at(named, F.col("source")) if weights else named, F.lit(0.0)).cast("double")
    sized = counts.withColumn("share", share)
    totals = sized.agg(F.sum("share").alias("shares"), F.sum("documents").alias("total")).first()
    if not totals.shares:
        return sized.select("source", "documents", F.lit(0.0).alias("rate"))
    return sized.select("source", "documents",
                        (F.col("share") * (size * totals.total / totals.shares) / F.col("documents")).alias("rate"))


def _poisson_steps(rate):
    """Cumulative Poisson probabilities of 0, 1, 2, ... as an array, up to where the rest is below 1e-16."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 25).cast("int")
    zero = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(s, k):
        log = s["log"] + F.log(rate) - F.log(k)
        total = s["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(s["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), zero, add)["steps"])


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, exponent: float = 0.7,
                size: float = 1.0, seed: int = 17) -> DataFrame:
    """Repeat every document by a Poisson count with its source's rate as the mean, and shuffle all copies.

    The count comes from inverting the distribution at a number hashed from the
    document and ``seed``, so a rerun gives the same mixture. Returns the input
    columns and ``copy`` (from 1; underscores are added if that name is taken).
    Documents drawn zero times are absent. Null texts and ids are drawn like any
    others; equal rows get equal counts. An empty table gives an empty result.
    """
    rates = repetition_rates(docs, weights, exponent, size)
    source, steps, copy, draw, order = (free_name(docs, x) for x in ("mix_source", "mix_steps", "copy", "mix_draw", "mix_order"))
    table = rates.select(F.col("source").alias(source), _poisson_steps(F.col("rate")).alias(steps))
    if table.count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    identity = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform = (F.shiftrightunsigned(identity, 11) + F.lit(0.5)) / F.lit(float(2**53))
    drawn = (docs.withColumn(draw, uniform)
             .join(table, F.col("source").eqNullSafe(F.col(source)))
             .withColumn(draw, F.size(F.filter(steps, lambda s: s < F.col(draw))))
             .where(F.col(steps).isNotNull() & (F.col(draw) > 0)))
    copies = drawn.select(*[F.col(f"`{c}`") for c in docs.columns], F.explode(F.sequence(F.lit(1), F.col(draw))).alias(copy))
    mixed = copies.withColumn(order, F.xxhash64(F.lit(seed + 1), "doc_id", copy, F.length("text")))
    return mixed.repartition(F.col(order)).sortWithinPartitions(order).drop(order)
