"""Sample-versus-blank area statistics of each feature.

All statistics are row-local over the feature's cells:

* ``proc_mean``: ceiling of the mean of positive procedural-blank areas;
* ``sample_mean`` / ``sample_median``: mean and median of real-sample areas
  above the cutoff;
* ``proc_median`` / ``fb_median``: medians of positive procedural and field
  blank areas;
* ratios of the sample statistics to the blank ones, rounded half to even;
  a ratio with a missing or zero part is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from chromaflow.functions.arrays import cells, keep, lit, mean, median, round_int, safe_ratio
from chromaflow.operators.detection import detected_areas
from chromaflow.sources.sheet import SampleSet


def proc_mean_expr(samples: SampleSet) -> str:
    return f"CAST(ceil({mean(keep(cells(samples.procedural), 'x > 0'))}) AS DOUBLE)"


def sample_median_expr(samples: SampleSet, cutoff: float) -> str:
    return median(keep(cells(samples.real), f"x > {lit(cutoff)}"))


def blank_stats(current: DataFrame, samples: SampleSet, cutoff: float, extra: tuple[str, ...] = (), detected: str | None = None) -> DataFrame:
    """The statistics of every feature; ``extra`` expressions over the row are appended.

    ``detected`` names a column that holds the ``detected_areas`` already.
    """
    names = [e.rsplit(" AS ", 1)[1] for e in extra]
    real_above = detected or detected_areas(samples, cutoff)
    return (current
            .selectExpr("feature_id",
                        f"{proc_mean_expr(samples)} AS proc_mean",
                        f"{mean(real_above)} AS sample_mean",
                        f"{median(real_above)} AS sample_median",
                        f"{median(keep(cells(samples.procedural), 'x > 0'))} AS proc_median",
                        f"{median(keep(cells(samples.field_blanks), 'x > 0'))} AS fb_median", *extra)
            .selectExpr("feature_id", "proc_mean", "sample_mean",
                        f"{round_int(safe_ratio('sample_mean', 'proc_mean'))} AS mean_ratio",
                        "sample_median", "proc_median", "fb_median",
                        f"{round_int(safe_ratio('sample_median', 'proc_median'))} AS median_ratio_proc",
                        f"{round_int(safe_ratio('sample_median', 'fb_median'))} AS median_ratio_fb", *names))
