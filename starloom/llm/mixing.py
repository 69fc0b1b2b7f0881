"""Mixing of sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent and normalised: 1 keeps the natural
shares, 0 makes all sources equal. The exponent is searched for a target entropy of the weights
or a limit on how often a source may repeat. The weights are then realised as whole and partial
permutations of each source, dealt over blocks that each hold the target mix.

Everything runs in Spark's own operators; only the totals of all sources reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.llm.tables import stored, table


def _search_exponent(shares: DataFrame, measure: Callable[[float], Column], met: Callable[[float], bool]) -> float:
    """Smallest exponent from 0 to 1 at which ``measure``, an aggregate over the sources, is met,
    given that it is met at all larger ones. Each job tests 15 exponents and keeps the interval
    with the change, so the interval shrinks 16-fold."""
    low, high = 0.0, 1.0
    even, natural = (v or 0.0 for v in shares.agg(measure(0.0), measure(1.0)).first())
    if met(even):
        return 0.0
    if not met(natural):
        raise ValueError(f"the natural mix does not meet the target: it has {natural:.4f}")
    for _ in range(4):
        tried = [low + (high - low) * i / 16 for i in range(1, 16)]
        values = shares.agg(*(measure(t).alias(f"_{i}") for i, t in enumerate(tried))).first()
        good = [t for t, v in zip(tried, values) if met(v)]
        bad = [t for t, v in zip(tried, values) if not met(v)]
        low, high = max([low, *bad]), min([high, *good])
    return high


def _entropy(exponent: float) -> Column:
    """Entropy in nats of the shares raised to ``exponent`` and normalised."""
    power = F.pow("_share", F.lit(exponent))
    return F.ln(F.sum(power)) - exponent * F.sum(power * F.ln("_share")) / F.sum(power)


def _most_repeats(exponent: float) -> Column:
    """How often the rarest source repeats when the commonest is seen once."""
    rate = F.pow("_share", F.lit(exponent - 1))
    return F.max(rate) / F.min(rate)


def source_rates(
    docs: DataFrame, max_repeats: float = 2.0, max_entropy: float | None = None, budget: float | None = None
) -> tuple[DataFrame, float, float]:
    """Weights of the sources of ``docs`` (columns ``_source``, ``_tokens``).

    Returns one row per source with ``_total`` tokens, ``_rows``, ``weight`` and ``_rate``, how
    often it is seen; the exponent; and the tokens of the mix. The mix is as even as the limit
    allows: no source more than ``max_repeats`` times as often as another or, if given, an entropy
    of the weights of at most ``max_entropy`` nats (an error if the natural mix has more). Without a ``budget`` of tokens the mix is just
    large enough to hold every document once.
    """
    totals = stored(docs.groupBy("_source").agg(F.sum("_tokens").alias("_total"), F.sum("_count").alias("_rows")), "source_totals")
    overall = totals.agg(F.sum("_total")).first()[0] or 1
    shares = totals.withColumn("_share", F.col("_total") / F.lit(float(overall)))
    if max_entropy is None:
        exponent = _search_exponent(shares, _most_repeats, lambda v: v <= max_repeats + 1e-9)
    else:
        exponent = _search_exponent(shares, _entropy, lambda v: v <= max_entropy + 1e-9)
    power = F.pow("_share", F.lit(exponent))
    scale, largest = shares.agg(F.sum(power), F.max(F.pow("_share", F.lit(1 - exponent)))).first()
    scale = scale or 1.0
    wanted = budget if budget is not None else overall * scale * (largest or 1.0)
    weighed = shares.withColumn("weight", power / scale)
    # Rounding must not turn a source seen exactly once into one seen almost once.
    return weighed.withColumn("_rate", F.round(F.col("weight") * wanted / F.col("_total"), 9)), exponent, float(wanted)


def mix_sources(
    docs: DataFrame, max_repeats: float = 2.0, max_entropy: float | None = None, budget: float | None = None,
    block_tokens: int = 1_000_000, seed: int = 0, rows_per_bucket: int = 20_000, tokens: Column | None = None,
) -> DataFrame:
    """The order in which documents of all sources are seen.

    One row per appearance: ``doc_id``, ``source``, ``tokens``, ``copy`` (0 for the first),
    ``weight`` of the source, ``block`` and ``place``, a random number that orders the block. A
    source seen 1.4 times has one whole permutation and the first 40 % of the tokens of another.
    Every block holds the sources in the target weights. Tokens are
    counted by the column ``tokens`` or, without one, as a quarter of a text's bytes, which holds for
    scripts without spaces too. A null source counts as the empty name and a null text as one token; rows that share id and source appear together as one document. See
    ``source_rates`` for the limits.
    """
    size = F.ceil(F.octet_length("text") / 4) if tokens is None else tokens
    size = F.greatest(F.coalesce(size, F.lit(0)), F.lit(1)).cast("long")
    rows = stored(
        docs.select("doc_id", F.coalesce("source", F.lit("")).alias("_source"), size.alias("_size"))
        .groupBy("doc_id", "_source").agg(F.sum("_size").alias("_tokens")).withColumn("_count", F.lit(1)),
        "source_rows",
    )
    rates, _, wanted = source_rates(rows, max_repeats, max_entropy, budget)
    blocks = max(1, round(wanted / block_tokens))
    seen = (
        rows.join(rates.select("_source", "_total", "_rows", "_rate", "weight"), "_source")
        .withColumn("copy", F.explode(F.sequence(F.lit(0), F.greatest(F.ceil("_rate") - 1, F.lit(0)).cast("int"))))
        .withColumn("place", F.xxhash64("doc_id", "_source", "copy", F.lit(seed)))
        .withColumn("_bucket", F.floor((F.col("place") / F.lit(2.0**64) + 0.5) * F.ceil(F.col("_rows") / rows_per_bucket)))
    )
    # Running token counts in two steps: over buckets of the permutation, then within a bucket.
    buckets = seen.groupBy("_source", "copy", "_bucket").agg(F.sum("_tokens").alias("_sum"))
    earlier = Window.partitionBy("_source", "copy").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select("_source", "copy", "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_base"))
    inside = Window.partitionBy("_source", "copy", "_bucket").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    at = F.col("copy") + (F.col("_base") + F.coalesce(F.sum("_tokens").over(inside), F.lit(0))) / F.col("_total")
    return (
        seen.join(buckets, ["_source", "copy", "_bucket"]).withColumn("_at", at).where("_at < _rate")
        .select(
            "doc_id", F.col("_source").alias("source"), F.col("_tokens").alias("tokens"), "copy", "weight",
            F.least(F.floor(F.col("_at") / F.col("_rate") * blocks), F.lit(blocks - 1)).cast("long").alias("block"), "place",
        )
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed as evenly as two appearances of each allow."""
    return mix_sources(table(spark, folder, "documents"))


def repeat_to_weights(docs: DataFrame, max_repeats: float = 2.0) -> DataFrame:
    """``docs`` with each row as often as the mix shows it; no row is lost and all columns stay."""
    plan = mix_sources(docs, max_repeats).groupBy(F.col("doc_id").alias("_id"), F.col("source").alias("_source")).agg(
        F.count("*").cast("int").alias("_times")
    )
    rows = docs.select(F.struct(*docs.columns).alias("row"))  # whose columns may have any name
    same = F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.coalesce("row.source", F.lit("")) == F.col("_source"))
    return rows.join(plan, same).select(F.explode(F.array_repeat("row", F.col("_times"))).alias("row")).select("row.*")
