"""Jobs estimating the noise cutoff from the distribution of positive peak areas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chromaflow.operators import distribution as dist
from chromaflow.operators import kde, mixture, reshape
from chromaflow.plans.common import DEFAULT_CUTOFF, load
from chromaflow.sources.sheet import SampleSet, table_path
from chromaflow.sources.tables import materialise


def positive_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Positive, recorded area cells of the current features (column ``v``)."""
    inp = load(spark, folder)
    return dist.positive_values(reshape.to_long(inp.current, inp.samples))


def log_areas(spark: SparkSession, folder: str) -> DataFrame:
    return dist.log10_values(positive_areas(spark, folder))


def log_areas_of(features: DataFrame, samples: SampleSet) -> DataFrame:
    """The same values from a table of current features."""
    return dist.log10_values(dist.positive_values(reshape.to_long(features, samples)))


def area_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dist.area_summary(spark, positive_areas(spark, folder))


def area_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    return dist.approx_percentiles(positive_areas(spark, folder))


def two_pass(x: DataFrame, build) -> DataFrame:
    """``build(x)`` with ``x`` cached while it runs.

    Curves and histograms read the values twice: once for the range and
    spread that fix the grid, once for the counts or kernel sums.  The
    values are cached for both passes and the grid-sized result (its size is
    set by the grid parameter, not by the data) is written, so the
    cache is released before the result is returned.
    """
    x = x.persist()
    try:
        return materialise(build(x), "area-curve")
    finally:
        x.unpersist()


def area_histogram(spark: SparkSession, folder: str, bins: int = 100) -> DataFrame:
    return two_pass(log_areas(spark, folder), lambda x: dist.histogram(spark, x, bins))


def area_kde(spark: SparkSession, folder: str) -> DataFrame:
    return two_pass(log_areas(spark, folder), lambda x: kde.kde_curve(spark, x))


def area_kde_binned(spark: SparkSession, folder: str) -> DataFrame:
    return two_pass(log_areas(spark, folder), lambda x: kde.binned_curve(spark, x))


def kde_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return kde.kde_cutoff(spark, area_kde(spark, folder))


def kde_cutoff_events(spark: SparkSession, folder: str) -> DataFrame:
    """The density-valley cutoff on the positive values of the events table."""
    events = spark.read.parquet(table_path(folder, "events"))
    x = dist.log10_values(dist.positive_values(events, "value"))
    return kde.kde_cutoff(spark, two_pass(x, lambda v: kde.kde_curve(spark, v)))


def area_mixture_fit(spark: SparkSession, folder: str) -> DataFrame:
    return mixture.mixture_table(spark, mixture.fit_mixture(log_areas(spark, folder)))


def gmm_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    return mixture.gmm_cutoff_table(spark, mixture.fit_mixture(log_areas(spark, folder)))


def mixture_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Density of each fitted component on the grid of the area KDE."""
    def build(x: DataFrame) -> DataFrame:
        return mixture.component_curves(kde.grid_table(spark, kde.curve_stats(x)), mixture.fit_mixture(x))
    return two_pass(log_areas(spark, folder), build)


def estimates(spark: SparkSession, log_values: DataFrame) -> dict:
    """KDE valley, mixture crossing and their combinations, as numbers."""
    x = log_values.persist()
    try:
        stats = kde.curve_stats(x)
        valley = kde.kde_cutoff(spark, kde.kde_curve(spark, x, stats=stats)).collect()[0]
        comps = mixture.fit_mixture(x)
    finally:
        x.unpersist()
    gmm = 10 ** mixture.crossing(*(c[k] for c in comps[:2] for k in ("mean", "sigma"))) if comps else None
    out = {"n_values": stats["n"], "kde_cutoff": valley.kde_cutoff, "n_minima": valley.n_minima, "gmm_cutoff": gmm}
    out.update(mixture.combine(valley.kde_cutoff, gmm))
    return out


def estimate_detection_cutoff(spark: SparkSession, folder: str) -> DataFrame:
    e = estimates(spark, log_areas(spark, folder))
    cols = ["n_values", "kde_cutoff", "n_minima", "gmm_cutoff", "cutoff_high", "cutoff_low", "cutoff_mean"]
    return spark.createDataFrame([tuple(e[c] for c in cols)],
                                 "n_values BIGINT, kde_cutoff DOUBLE, n_minima INT, gmm_cutoff DOUBLE, "
                                 "cutoff_high DOUBLE, cutoff_low DOUBLE, cutoff_mean DOUBLE")


def resolve_cutoff(spark: SparkSession, folder: str, custom: float = DEFAULT_CUTOFF) -> DataFrame:
    e = estimates(spark, log_areas(spark, folder))
    rows = [(c, mixture.resolve_cutoff(e, c, custom)) for c in mixture.CUTOFF_CHOICES]
    return spark.createDataFrame(rows, "choice STRING, cutoff DOUBLE")
