"""Resample a corpus to target mixture weights using soft domain memberships.

A document with ``n`` tokens and memberships ``p``, sampled at rate ``r``, contributes an expected
``r n p`` tokens to the domains. Projected gradient descent fits one rate per document, between 0
and a maximum, to minimize the weighted squared error between the token totals and the targets.

A document's gradient is the dot product of its memberships with a small shared vector, plus a
per-source scalar. Rates therefore need not be stored: tasks recompute them from the step history,
and each iteration is a single pass that aggregates token totals for several candidate step sizes.

The targets table has one row per domain and per source with a target. There can be as many sources
as documents, so per-source values stay in that table and are joined to the documents.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.arrays import to_matrix, matrix_to_list_array
from skyledger.llm.domains import DomainClassifier
from skyledger.llm.identity import doc_key
from skyledger.sources.scratch import materialize

MAX_ITERATIONS = 40
TOLERANCE = 1e-3
ROWS_PER_TASK = 50_000

_STEP_SIZES = 2.0 ** np.arange(0, 6, 0.5)
_DAMPING = 0.01


@dataclass(frozen=True)
class MixtureConfig:
    """Target shares and sampling settings for a data mixture.

    ``domains`` and ``sources`` give target shares of the mixture's tokens. Domains are soft
    assignments from the classifier. Sources are hard assignments from the ``source`` column, and
    unlisted sources are unconstrained. Pass ``sources`` as a mapping or as a DataFrame with one
    ``source, share`` row per source.
    ``volume`` is the mixture size as a multiple of the corpus size. ``max_rate`` caps the expected
    number of copies of each document, so a value of 1 disables upsampling.
    """

    domains: Mapping[str, float]
    sources: Mapping[str, float] | DataFrame = field(default_factory=dict)
    volume: float = 1.0
    max_rate: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if isinstance(self.sources, DataFrame):
            min_share, total, is_valid = self.sources.selectExpr(
                "coalesce(min(share), 0)",
                "coalesce(sum(share), 0)",
                "count(DISTINCT source) = count(*) AND count(share) = count(*)",
            ).first()
            if not is_valid:
                raise ValueError("each source must be named once, with a share")
        else:
            min_share = min(self.sources.values(), default=0)
            total = sum(self.sources.values())
        if min([*self.domains.values(), min_share, self.volume, self.max_rate]) < 0:
            raise ValueError("shares, volume and max_rate cannot be negative")
        if not math.isclose(sum(self.domains.values()), 1) or total > 1 + 1e-9:
            raise ValueError(
                "domain shares must add up to 1, and source shares to at most 1"
            )


@dataclass(frozen=True)
class _RateModel:
    """Computes sampling rates from posteriors by replaying the domain and source gradient steps."""

    n_domains: int
    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def rates(self, posteriors: pa.Array, source_steps: pa.Array) -> np.ndarray:
        memberships = to_matrix(posteriors, self.n_domains)
        rates = np.full(len(memberships), float(self.start))
        for step, source_step in zip(
            self.steps, to_matrix(source_steps, len(self.steps)).T
        ):
            rates = np.clip(rates - memberships @ step - source_step, 0, self.max_rate)
        return rates

    def tokens_along(self, gradient: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        """Return each document's expected tokens after the next step, one column per step size."""
        doc_gradients = to_matrix(batch["posteriors"], self.n_domains) @ gradient
        updates = np.outer(doc_gradients + batch["gradient"].to_numpy(), _STEP_SIZES)
        new_rates = self.rates(batch["posteriors"], batch["steps"])[:, None] - updates
        return (
            np.clip(new_rates, 0, self.max_rate) * batch["n_tokens"].to_numpy()[:, None]
        )

    def with_sources(self, df: DataFrame, targets: DataFrame) -> DataFrame:
        """Join per-source ``steps`` and ``gradient``, using zeros for unconstrained sources."""
        sources = targets.filter("source IS NOT NULL").select(
            "source", "steps", "gradient"
        )
        steps = F.coalesce("steps", F.array_repeat(F.lit(0.0), len(self.steps)))
        return (
            df.join(sources, "source", "left")
            .withColumn("steps", steps)
            .fillna(0, "gradient")
        )


@dataclass(frozen=True)
class _FitResult:
    """The loss, token error (``miss``) and gradient of a line search trial.

    ``gradient`` is the domain gradient. Per-source gradients are stored in ``goals``.
    """

    trial: int
    loss: float
    miss: float
    gradient: np.ndarray
    goals: DataFrame


def plan_mixture(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Return ``doc_id``, ``domain``, ``posteriors``, ``n_tokens``, ``rate`` and ``copies`` per row.

    Tokens are words, and ``domain`` is the most probable domain. ``copies`` is the rate rounded
    stochastically using a hash of the document and the seed, so reruns are deterministic and
    duplicate rows get the same count. Infeasible targets, such as one for an absent domain, are
    approximated as closely as the rates allow. Null and empty texts have no tokens and a rate of 0.
    """
    argmax_position = F.array_position("posteriors", F.array_max("posteriors")).cast(
        "int"
    )
    domain = F.element_at(F.lit(list(classifier.domains)), argmax_position).alias(
        "domain"
    )
    plan_df = _build_sampling_plan(docs, classifier, config)
    return plan_df.select(
        "key.doc_key.doc_id", domain, "posteriors", "n_tokens", "rate", "copies"
    )


def mix_documents(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Replicate each row of ``docs`` by the ``copies`` count that ``plan_mixture`` assigns it."""
    plan_df = (
        _build_sampling_plan(docs, classifier, config)
        .select("key", "copies")
        .distinct()
        .filter("copies > 0")
    )
    keyed_df = docs.select(_sampling_key(docs, config), F.struct("*").alias("row"))
    sampled_df = keyed_df.join(materialize(plan_df), "key")
    return sampled_df.selectExpr("row", "explode(sequence(1, copies))").select("row.*")


def compute_tempered_shares(docs: DataFrame, exponent: float = 0.5) -> DataFrame:
    """Compute a ``share`` per ``source`` proportional to its byte size raised to ``exponent``.

    This downweights the largest sources. The null source and sources without text are excluded,
    and the remaining sources keep their original combined share.
    """
    sizes = materialize(
        docs.groupBy("source").agg(F.sum(F.octet_length("text")).alias("size"))
    )
    is_eligible = F.expr("source IS NOT NULL AND size > 0")
    weight = F.col("size") ** exponent
    combined_share = F.try_divide(
        F.sum(F.when(is_eligible, F.col("size"))), F.sum("size")
    )
    scale = sizes.agg(combined_share / F.sum(F.when(is_eligible, weight))).first()[0]
    return sizes.filter(is_eligible).select(
        "source", (weight * (scale or 0.0)).alias("share")
    )


def _sampling_key(docs: DataFrame, config: MixtureConfig) -> Column:
    """Build the key that determines a row's rate: its document, plus source if any has a target."""
    by_source = isinstance(config.sources, DataFrame) or config.sources
    source = docs["source"] if by_source else F.lit(None)
    return F.struct(doc_key(docs), source.cast("string").alias("source")).alias("key")


def _build_sampling_plan(
    docs: DataFrame, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    if unknown := set(config.domains) - set(classifier.domains):
        raise ValueError(f"the classifier does not know the domains {sorted(unknown)}")
    classified = docs.select(
        _sampling_key(docs, config), classifier.memberships().alias("x")
    )
    classified = materialize(classified.select("key", "key.source", "x.*"))
    targets = _build_targets(docs.sparkSession, classifier, config)
    model, targets = _optimize_rates(
        classified.drop("key"), targets, len(classifier.domains), config
    )

    @F.arrow_udf("double")
    def compute_rate(posteriors: pa.Array, source_steps: pa.Array) -> pa.Array:
        return pa.array(model.rates(posteriors, source_steps))

    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), "key.doc_key"), 11) / 2**53
    )
    return (
        model.with_sources(classified, targets)
        .withColumn("rate", compute_rate("posteriors", "steps") * F.signum("n_tokens"))
        .withColumn("copies", F.floor(F.col("rate") + uniform_hash))
    )


def _build_targets(
    spark: SparkSession, classifier: DomainClassifier, config: MixtureConfig
) -> DataFrame:
    """Return the target ``share`` for each ``domain`` index and each configured ``source``."""
    shares = [float(config.domains.get(domain, 0)) for domain in classifier.domains]
    domains = spark.range(1, numPartitions=1).select(
        F.posexplode(F.lit(shares)).alias("domain", "share")
    )
    sources = config.sources
    if not isinstance(sources, DataFrame):
        pairs = [(source, float(share)) for source, share in sources.items()]
        sources = spark.createDataFrame(pairs, "source string, share double")
    sources = sources.selectExpr("string(source) AS source", "double(share) AS share")
    return domains.unionByName(sources, allowMissingColumns=True)


def _optimize_rates(
    df: DataFrame, targets: DataFrame, n_domains: int, config: MixtureConfig
) -> tuple[_RateModel, DataFrame]:
    """Run gradient descent from uniform rates until within tolerance or the loss stops improving.

    Errors are weighted by the inverse Gram matrix of the memberships, and each document's step is
    scaled by its token count. With this preconditioning, a step size of 1 always reduces the loss
    and overlapping domains do not slow convergence. Returns the rate model and the targets with
    their ``steps``.
    """
    n_partitions = max(math.ceil(df.count() / ROWS_PER_TASK), 2)

    def get_moments(batch: pa.RecordBatch) -> np.ndarray:
        n_tokens = batch["n_tokens"].to_numpy()[:, None]
        return np.c_[n_tokens, n_tokens * to_matrix(batch["posteriors"], n_domains)]

    targets = _with_totals(
        targets, df.coalesce(n_partitions), get_moments, n_domains, n_domains + 1
    )
    mass = F.col("totals")[0]
    mixture_tokens = (
        config.volume * targets.filter("domain IS NOT NULL").agg(F.sum(mass)).first()[0]
    )
    targets = targets.withColumn("target", F.col("share") * mixture_tokens)
    targets, weights = _invert_gram_matrix(
        targets, mass, F.slice("totals", 2, n_domains), n_domains
    )

    model = _RateModel(n_domains, min(config.volume, config.max_rate), config.max_rate)
    targets = targets.withColumns(
        {
            "totals": F.array(mass * model.start),
            "steps": F.array().cast("array<double>"),
        }
    )
    fit = _select_best_fit(targets, weights)
    while len(model.steps) < MAX_ITERATIONS and fit.miss > TOLERANCE * mixture_tokens:
        joined = model.with_sources(df, fit.goals).coalesce(n_partitions)
        estimate_tokens = partial(model.tokens_along, fit.gradient)
        trials = _with_totals(
            fit.goals, joined, estimate_tokens, n_domains, len(_STEP_SIZES)
        )
        next_fit = _select_best_fit(
            trials.withColumnRenamed("gradient", "direction"), weights
        )
        if next_fit.loss > (1 - TOLERANCE) * fit.loss:
            break
        step_size = float(_STEP_SIZES[next_fit.trial])
        model = replace(model, steps=(*model.steps, step_size * fit.gradient))
        steps = F.array_append("steps", F.col("direction") * step_size)
        fit = replace(
            next_fit, goals=next_fit.goals.withColumn("steps", steps).drop("direction")
        )
    return model, fit.goals


def _invert_gram_matrix(
    targets: DataFrame, mass: Column, overlaps: Column, n_domains: int
) -> tuple[DataFrame, np.ndarray]:
    """Invert the damped Gram matrix, given each target's total and per-domain token counts.

    Sources are disjoint, so the inverse is ``diag(weight) + coupling @ weights @ coupling.T``.
    Each target gets its ``weight`` and its row of ``coupling``. ``weights``, the inverse of the
    Schur complement, is only ``n_domains`` by ``n_domains``.
    """
    is_domain = F.col("domain").isNotNull()
    damping = _DAMPING * F.greatest(mass, "target") + 1
    targets = targets.withColumn(
        "weight", F.when(is_domain, 0.0).otherwise(1 / (mass + damping))
    )

    def one_hot(index: Column) -> Column:
        return F.col("domain").eqNullSafe(index).cast("double")

    coupling = F.transform(
        overlaps, lambda x, index: one_hot(index) - x * F.col("weight")
    )
    damped = F.transform(overlaps, lambda x, index: x + one_hot(index) * damping)
    targets = targets.withColumn("coupling", coupling)
    return targets, np.linalg.inv(_compute_coupled_sums(targets, damped, n_domains))


def _select_best_fit(targets: DataFrame, weights: np.ndarray) -> _FitResult:
    """Return the fit with the lowest loss among the trials in the ``totals`` array column."""
    errors = F.transform("totals", lambda total: total - F.col("target"))
    # Sum the source errors; otherwise many small sources would all start out within tolerance.
    token_error = F.expr(
        "greatest(max(abs(x)) FILTER (WHERE domain IS NOT NULL),"
        " sum(abs(x)) FILTER (WHERE domain IS NULL))"
    )
    sums = _compute_coupled_sums(
        targets, errors, len(weights), F.expr("sum(weight * x * x)"), token_error
    )
    coupled = sums[:, :-2]
    squared_errors = sums[:, -2]
    token_errors = sums[:, -1]
    gradients = coupled @ weights
    losses = squared_errors + (coupled * gradients).sum(axis=1)
    best = int(losses.argmin())
    coupling_terms = F.zip_with(
        "coupling", F.lit(gradients[best].tolist()), lambda a, b: a * b
    )
    gradient = F.aggregate(
        coupling_terms, F.col("weight") * errors[best], lambda acc, x: acc + x
    )
    targets = targets.withColumn("gradient", gradient).drop("totals")
    return _FitResult(best, losses[best], token_errors[best], gradients[best], targets)


def _compute_coupled_sums(
    targets: DataFrame, values: Column, n_domains: int, *aggs: Column
) -> np.ndarray:
    """Return one row per element ``x`` of ``values``: the sum of ``x * coupling``, then ``aggs``."""
    sums = [F.expr(f"sum(x * coupling[{domain}])") for domain in range(n_domains)]
    by_position = targets.select("*", F.posexplode(values).alias("place", "x")).groupBy(
        "place"
    )
    return np.array(sorted(by_position.agg(*sums, *aggs).collect()))[:, 1:]


def _with_totals(
    targets: DataFrame, df: DataFrame, value_fn: Callable, n_domains: int, width: int
) -> DataFrame:
    """Add ``totals`` to each target: the membership-weighted sum of ``value_fn(batch)`` rows."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = value_fn(batch)
            sources = batch["source"].dictionary_encode("encode")
            names = sources.dictionary
            sums = np.zeros((n_domains + len(names), width))
            sums[:n_domains] = to_matrix(batch["posteriors"], n_domains).T @ values
            np.add.at(sums, n_domains + sources.indices.to_numpy(), values)
            indices = np.arange(len(sums), dtype=np.int32)
            yield pa.record_batch(
                {
                    "domain": pa.array(indices, mask=indices >= n_domains),
                    "source": pa.concat_arrays(
                        [pa.nulls(n_domains, names.type), names]
                    ),
                    "sums": matrix_to_list_array(sums),
                }
            )

    subtotals = df.mapInArrow(
        aggregate_batches, "domain int, source string, sums array<double>"
    )
    cols = [
        F.first(name, True).alias(name)
        for name in targets.drop("domain", "source").columns
    ]
    totals = F.array(
        [F.expr(f"coalesce(sum(sums[{index}]), 0)") for index in range(width)]
    )
    by_target = targets.unionByName(subtotals, allowMissingColumns=True).groupBy(
        "domain", "source"
    )
    return materialize(
        by_target.agg(*cols, totals.alias("totals")).filter("share IS NOT NULL")
    )
