"""chromaflow: Spark jobs for GCxGC-MS feature tables.

A feature sheet holds one row per chromatographic feature: metadata on the
left (name, retention times, spectrum text, identification codes) and one
peak-area column per injected sample on the right.  The library cleans such
sheets, estimates a noise cutoff from the distribution of peak areas, merges
near-duplicate unknown features, counts detections against blanks, assigns a
priority to every feature and censors areas below the detection limit.

Every step is a DataFrame-in, DataFrame-out function with explicit
parameters, so steps can run alone, be chained into the full run in
``chromaflow.plans.pipeline``, and scale from ``local[*]`` to a cluster.
"""

__version__ = "0.1.0"
