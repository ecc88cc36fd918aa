"""viewrate: view-through-rate modelling for video-ad impression logs on Apache Spark.

The library turns raw impression log lines into validated impressions, encodes them into
sparse feature vectors from configurable feature groups and lookup tables, trains and applies
logistic, boosted-tree and naive Bayes models, scores tables with imported tree ensembles, and
reports ranking, calibration and threshold metrics.  Every step is a DataFrame transformation,
so Catalyst plans it and the work spreads over the cluster.

Subpackages:

* ``sources``   -- table and text-file readers, sinks for text outputs and lookup files
* ``functions`` -- column builders for the log's field rules and feature keys
* ``operators`` -- DataFrame -> DataFrame steps: parse, lookups, layout, encode, models, metrics
* ``plans``     -- end-to-end jobs over a folder of input tables
* ``streaming`` -- Structured Streaming jobs over arriving log lines
"""

__version__ = "0.1.0"
