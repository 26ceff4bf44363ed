"""Predictive maintenance for trolley fleets on Spark.

Raw telemetry points become typed events, cumulative run-to-failure episodes,
data-anchored one-minute buckets, remaining-useful-life labels, scaled
features and sliding windows; a recurrent regressor is fitted as a
distributed job, evaluated by time to failure and used to score a fleet with
bootstrap-derived ranges.

Modules:
    sources     reading and writing tables, CSV exports and model bundles
    functions   column expressions shared by the operators
    operators   DataFrame -> DataFrame building blocks
    model       the recurrent learner and its batch scoring
    plans       end-to-end jobs that read tables by path
    streaming   Structured Streaming versions of the classification and bucketing
"""

__all__ = ["session"]
