"""rankfold: pairwise-ranking (BPR) recommender training and rating analytics on Spark.

The package is organised by role:

* ``functions``  - column expressions: keyed randomness, vector arithmetic, latest-row ordering.
* ``sources``    - readers and writers: table folders, JDBC, schema-checked loaders, model sinks.
* ``operators``  - DataFrame-to-DataFrame building blocks (preparation, sampling, factors,
  gradients, evaluation, profiling, upserts).
* ``plans``      - multi-step jobs composed from operators (prepare, train, fit, resume, warm start).
* ``streaming``  - Structured Streaming versions of the rating maintenance and scoring jobs.
"""

from rankfold.config import RankConfig

__all__ = ["RankConfig"]
