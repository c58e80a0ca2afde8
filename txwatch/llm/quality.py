"""Document quality classifier that combines text features with site-level priors.

A logistic regression on text statistics scores each document. The scores are aggregated into a
posterior rate of good documents per host, shrunk toward the corpus rate, and per path, shrunk
toward the host rate. Shrinkage strength is estimated from the variance between hosts and between
paths. The path rate is then used as the prior and updated with the document's text evidence.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    log,
    struct,
    xxhash64,
)

from txwatch.llm.frames import (
    apply_arrow_udf,
    salted_lookup_join,
    deduplicate_by_id,
    settle,
    text_of,
)
from txwatch.llm.words import Words, count_hashes_per_text

# Byte classes for the character ratio features. UTF-8 continuation bytes are not counted.
_BYTE_CLASSES = [
    list(string.ascii_uppercase.encode()),
    list(string.digits.encode()),
    list(b".,"),
    list(b"!?"),
    list(b":;'\"()-/@"),
    list(b"#$%&*+<=>[\\]^_`{|}~"),
    list(b"\n"),
    [*range(0x09), *range(0x0E, 0x20), 0x7F],
]
_REPEATED_NGRAMS = (1, 2, 5)
# Each ratio and its square root, plus word count and mean word length.
_N_FEATURES = 2 * (len(_BYTE_CLASSES) + len(_REPEATED_NGRAMS)) + 2

_RIDGE = 1.0
_NEWTON_STEPS = 30
_MAX_LOG_ODDS = 30.0
# Minimum and maximum prior strength, as a pseudo-count of documents.
_PRIOR_STRENGTHS = (2.0, 1e9)


@dataclass(frozen=True)
class Classifier:
    """Logistic model of the log-odds that a text is good, given a class prior of `base_rate`."""

    weights: tuple[float, ...]
    intercept: float
    base_rate: float

    @classmethod
    def fit(cls, features: np.ndarray, labels: np.ndarray) -> "Classifier":
        """Fit a ridge logistic regression by Newton's method. Empty input gives a neutral model."""
        n_rows = max(len(features), 1)
        mean = features.sum(axis=0) / n_rows
        # Clip the scale so features with low training variance cannot dominate at inference.
        scale = np.sqrt(((features - mean) ** 2).sum(axis=0) / n_rows).clip(min=0.05)
        design = np.column_stack([(features - mean) / scale, np.ones(len(features))])
        coefs = np.zeros(design.shape[1])
        penalty = _RIDGE * np.eye(design.shape[1])
        for _ in range(_NEWTON_STEPS):
            probs = 1 / (
                1 + np.exp(-(design @ coefs).clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
            )
            hessian = design.T * (probs * (1 - probs)) @ design + penalty
            coefs += np.linalg.solve(
                hessian, design.T @ (labels - probs) - penalty @ coefs
            )
        weights = coefs[:-1] / scale
        base_rate = (labels.sum() + 1) / (len(labels) + 2)
        return cls(
            tuple(weights.tolist()), float(coefs[-1] - weights @ mean), float(base_rate)
        )

    def log_odds(self, features: Column) -> Column:
        """Return the clipped log-odds. Null features (a text with no words) get the minimum."""
        terms = (features[i] * weight for i, weight in enumerate(self.weights))
        total = coalesce(sum(terms, lit(self.intercept)), lit(-_MAX_LOG_ODDS))
        return least(greatest(total, lit(-_MAX_LOG_ODDS)), lit(_MAX_LOG_ODDS))


def classify(
    docs: DataFrame,
    labels: DataFrame,
    *,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
    max_training_rows: int = 50_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Score every document and return the output of `with_site_priors` with a `keep` flag.

    Texts that are null or have no words are never kept. A null host or path is treated as empty.
    Rows with a null id are dropped, and duplicate ids resolve to the maximum text or label.

    Args:
        labels: ids labelled 1 for good or 0 for bad; other values are ignored. With no labels, the
            text model is neutral and every text with words is kept at the default threshold.
        host, path: the document's site and site section, e.g. `url_filter.extract_host` and
            `url_filter.extract_section` applied to its URL.
        max_training_rows: maximum number of labelled documents to train on, sampled by id hash.
            Scores and site statistics cover all documents.
    """
    projected = docs.select(
        col(id_column).cast("long").alias("doc_id"),
        text_of(host).alias("host"),
        text_of(path).alias("path"),
        text_of(text_column).alias("text"),
    )
    features = apply_arrow_udf(text_features, "array<double>", col("text"))
    featurized = deduplicate_by_id(projected, "doc_id", "text").withColumn(
        "features", features
    )
    featurized = settle(featurized.drop("text"))
    valid_labels = labels.filter(col(label_column).isin(0, 1)).select(
        col(id_column).cast("long").alias("doc_id"),
        (col(label_column) == 1).alias("is_good"),
    )
    examples = featurized.filter("features IS NOT NULL").join(
        valid_labels.groupBy("doc_id").agg(F.max("is_good").alias("is_good")), "doc_id"
    )
    classifier = _fit_on_sample(examples, max_training_rows)
    scored = featurized.select(
        "doc_id",
        "host",
        "path",
        isnotnull("features").alias("has_words"),
        classifier.log_odds(col("features")).alias("log_odds"),
    )
    adjusted = with_site_priors(scored, classifier.base_rate)
    keep = col("has_words") & (col("quality") >= threshold)
    return adjusted.withColumn("keep", keep).drop("has_words", "log_odds")


def with_site_priors(scored: DataFrame, base_rate: float) -> DataFrame:
    """Add `text_quality`, the `host_rate` and `path_rate` priors, and the posterior `quality`.

    `scored` must have `doc_id`, `host`, `path`, `has_words` and the `log_odds` from a classifier
    with class prior `base_rate`. Rates of good documents are leave-one-out, to avoid counting a
    document's own text twice, and exclude documents with no words.
    """
    scored = scored.withColumn("text_quality", _sigmoid(col("log_odds")))
    paths = settle(
        scored.groupBy("host", "path").agg(
            expr("double(count_if(has_words)) AS n"),
            expr("sum(if(has_words, text_quality, 0)) AS good"),
            expr("sum(if(has_words, text_quality * text_quality, 0)) AS squares"),
        )
    )
    hosts = paths.groupBy("host").agg(
        *(F.sum(c).alias(c) for c in ("n", "good", "squares"))
    )
    n_docs, n_good = hosts.agg(F.sum("n"), F.sum("good")).first()
    corpus_rate = ((n_good or 0) + 2 * base_rate) / ((n_docs or 0) + 2)
    host_strength = _estimate_prior_strength(hosts, lit(""), corpus_rate)
    path_strength = _estimate_prior_strength(paths, col("host"), corpus_rate)

    def nest_totals(groups: DataFrame, stats_column: str, *keys: str) -> DataFrame:
        return groups.select(*keys, struct("n", "good").alias(stats_column))

    def posterior(stats_column: str, prior: Column, strength: float) -> Column:
        own_count = col("has_words").cast("int")
        n_other_good = col(f"{stats_column}.good") - own_count * col("text_quality")
        return (strength * prior + n_other_good) / (
            strength + col(f"{stats_column}.n") - own_count
        )

    by_path = nest_totals(paths, "on_path", "host", "path")
    by_host = nest_totals(hosts, "on_host", "host")
    site_totals = settle(salted_lookup_join(by_path, by_host, "host", by="path"))
    log_likelihood_ratio = col("log_odds") - _logit(lit(base_rate))
    return (
        salted_lookup_join(scored, site_totals, ["host", "path"], by="doc_id")
        .withColumn("host_rate", posterior("on_host", lit(corpus_rate), host_strength))
        .withColumn("path_rate", posterior("on_path", col("host_rate"), path_strength))
        .select(*scored.columns, "host_rate", "path_rate")
        .withColumn(
            "quality", _sigmoid(log_likelihood_ratio + _logit(col("path_rate")))
        )
    )


def text_features(texts: pa.Array) -> pa.Array:
    """Compute character class ratios, repeated n-gram ratios and length features for each text.

    Returns null for texts with no words.
    """
    words = Words(texts)
    byte_counts = np.stack(
        [
            np.bincount(np.frombuffer(words.text(i), "u1"), minlength=256)
            for i in range(len(texts))
        ]
    )
    n_chars = (byte_counts.sum(axis=1) - byte_counts[:, 0x80:0xC0].sum(axis=1)).clip(
        min=1
    )
    ratios = [
        byte_counts[:, byte_class].sum(axis=1) / n_chars for byte_class in _BYTE_CLASSES
    ]
    for ngram_size in _REPEATED_NGRAMS:
        text_idx, _, ngram_hashes = words.windows(ngram_size)
        text_idx, _, occurrences = count_hashes_per_text(text_idx, ngram_hashes)
        ratios.append(
            np.bincount(text_idx, occurrences - 1, len(texts))
            / words.counts.clip(min=1)
        )
    log_lengths = [np.log1p(words.counts), np.log(n_chars / words.counts.clip(min=1))]
    features = np.column_stack([*ratios, *np.sqrt(ratios), *log_lengths])
    rows = [
        row if count else None
        for row, count in zip(features, words.counts, strict=True)
    ]
    return pa.array(rows, pa.list_(pa.float64()))


def _fit_on_sample(examples: DataFrame, max_rows: int) -> Classifier:
    sample_key = xxhash64("doc_id") / 2.0**64 + 0.5
    candidates = examples.filter(
        sample_key <= 1.1 * max_rows / max(examples.count(), 1)
    )
    sample = (
        candidates.orderBy(sample_key)
        .limit(max_rows)
        .select("features", "is_good")
        .toArrow()
    )
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, _N_FEATURES)
    )
    return Classifier.fit(features, sample["is_good"].to_numpy().astype(np.float64))


def _estimate_prior_strength(groups: DataFrame, parent: Column, rate: float) -> float:
    """Estimate the pseudo-count of the groups' beta prior by the method of moments.

    Uses ANOVA to estimate the variance between groups of the same parent beyond sampling noise.
    """
    by_parent = (
        groups.filter("n > 0")
        .groupBy(parent.alias("parent"))
        .agg(
            expr(
                "sum(good * good / n) - sum(good) * sum(good) / sum(n) AS between_squares"
            ),
            expr("count(*) - 1 AS between_freedom"),
            expr("sum(squares - good * good / n) AS within_squares"),
            expr("sum(n - 1) AS within_freedom"),
            expr("sum(n) - sum(n * n) / sum(n) AS weight"),
        )
        .drop("parent")
    )
    sums = by_parent.agg(*(F.sum(c).alias(c) for c in by_parent.columns)).first()
    min_strength, max_strength = _PRIOR_STRENGTHS
    if not sums.between_freedom or not sums.within_freedom:
        return max_strength
    expected_squares = sums.between_freedom * sums.within_squares / sums.within_freedom
    variance = (sums.between_squares - expected_squares) / sums.weight
    if variance <= 0:
        return max_strength
    return min(max(rate * (1 - rate) / variance - 1, min_strength), max_strength)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _logit(probability: Column) -> Column:
    epsilon = lit(1e-12)
    return log(greatest(probability, epsilon) / greatest(1 - probability, epsilon))
