"""URL blocking classifier trained on lexical features and target-encoded suffixes."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapgraph.llm.urls import boosting, lexical
from snapgraph.operators.frames import create_local_df
from snapgraph.sources import files
from snapgraph.sources.files import Location
from snapgraph.sources.scratch import materialize, release

MAX_ROWS = 200_000

_FOLDS = 5
# Pseudo-count that smooths each suffix's block rate toward the global rate.
_PRIOR_WEIGHT = 10


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble with ``n_urls`` and ``n_blocked`` counts for each training ``suffix``."""

    ensemble: boosting.Ensemble
    suffix_counts: DataFrame
    blocked_share: float

    def score(self, parsed_urls: DataFrame) -> DataFrame:
        """Add ``risk``, the predicted block probability, to rows with parsed URL parts."""
        features_df = _with_features(
            parsed_urls, self.suffix_counts, self.blocked_share
        )
        return features_df.select(
            *parsed_urls.columns, self.ensemble.probability().alias("risk")
        )

    def save(self, folder: Location) -> None:
        """Save the model to a new folder. An unsaved model is lost when the application ends."""
        self.suffix_counts.write.parquet(files.join(folder, "suffixes"))
        row = {"ensemble": self.ensemble.to_json(), "share": self.blocked_share}
        trees = create_local_df(
            self.suffix_counts.sparkSession, [row], "ensemble string, share double"
        )
        trees.write.parquet(files.join(folder, "trees"))

    @classmethod
    def load(cls, spark: SparkSession, folder: Location) -> "UrlModel":
        """Load a model written by :meth:`save`."""
        ensemble_json, block_rate = spark.read.parquet(
            files.join(folder, "trees")
        ).first()
        suffix_counts = spark.read.parquet(files.join(folder, "suffixes"))
        return cls(
            boosting.Ensemble.from_json(ensemble_json), suffix_counts, block_rate
        )


def train(
    labelled_df: DataFrame,
    max_rows: int = MAX_ROWS,
    settings: boosting.BoostingParams | None = None,
) -> UrlModel:
    """Train a model on a ``url`` column and a boolean ``blocked`` label.

    Rows are deduplicated, rows with a null in either column are dropped, and other columns are
    ignored. Larger inputs are sampled down to the ``max_rows`` rows with the lowest hashes,
    independent of partitioning. This also limits the broadcast suffix counts to four rows of
    three numbers per URL. A model trained on empty input predicts a risk of 0.5 for every URL.
    """
    sample = materialize(lexical.with_url_parts(_sample(labelled_df, max_rows)))
    block_rate = sample.agg(F.avg(F.col("blocked").cast("double"))).first()[0] or 0.0
    fold = F.pmod(F.xxhash64("host"), F.lit(_FOLDS))
    suffix = F.explode(F.array(*lexical.suffixes().values())).alias("suffix")
    suffix_rows = sample.select(suffix, fold.alias("fold"), "blocked")

    # Use out-of-fold counts, with folds assigned by host, to prevent target leakage.
    other_fold = F.explode(
        F.array_remove(F.sequence(F.lit(0), F.lit(_FOLDS - 1)), F.col("fold"))
    )
    replicated = suffix_rows.withColumn("fold", other_fold).withColumn(
        "fold", F.col("fold").cast("bigint")
    )
    out_of_fold_counts = _count_by_suffix(
        replicated.withColumn("suffix", F.xxhash64("suffix", "fold"))
    )
    train_df = materialize(_with_features(sample, out_of_fold_counts, block_rate, fold))
    feature_cols = [name for name in train_df.columns if name not in sample.columns]
    ensemble = boosting.fit(
        train_df, feature_cols, "blocked", settings or boosting.BoostingParams()
    )
    model = UrlModel(ensemble, materialize(_count_by_suffix(suffix_rows)), block_rate)
    release(sample, train_df)
    return model


def _sample(labelled_df: DataFrame, max_rows: int) -> DataFrame:
    valid_df = labelled_df.selectExpr(
        "string(url) AS url", "boolean(blocked) AS blocked"
    ).dropna()
    sample_key = F.xxhash64("url", "blocked").bitwiseAND((1 << 53) - 1) / (1 << 53)
    # Pre-filter to a small multiple of max_rows so the final sort does not cover the whole table.
    n_distinct = valid_df.agg(F.approx_count_distinct(sample_key)).first()[0]
    candidates = valid_df.filter(
        sample_key * n_distinct <= 2 * max_rows + 1000
    ).distinct()
    return candidates.orderBy(sample_key, "url", "blocked").limit(max_rows)


def _count_by_suffix(suffix_rows: DataFrame) -> DataFrame:
    aggregates = F.count("*").alias("n_urls"), F.count_if("blocked").alias("n_blocked")
    return suffix_rows.groupBy("suffix").agg(*aggregates)


def _with_features(
    parsed_urls: DataFrame,
    suffix_counts: DataFrame,
    prior_rate: float,
    fold: Column | None = None,
) -> DataFrame:
    """Add the lexical features and the smoothed block rate of each suffix."""
    features_df = parsed_urls.withColumns(lexical.features())
    smoothed_rate = (F.col("n_blocked") + _PRIOR_WEIGHT * prior_rate) / (
        F.col("n_urls") + _PRIOR_WEIGHT
    )
    for name, suffix in lexical.suffixes().items():
        keyed_df = features_df.withColumn(
            "suffix", suffix if fold is None else F.xxhash64(suffix, fold)
        )
        features_df = keyed_df.join(
            F.broadcast(suffix_counts), "suffix", "left"
        ).select(
            *features_df.columns,
            F.coalesce(smoothed_rate, F.lit(prior_rate)).alias(f"{name}_rate"),
        )
    return features_df
