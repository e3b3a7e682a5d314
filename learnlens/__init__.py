"""learnlens: assessment and learner analytics on Apache Spark.

Item response theory calibration and scoring, adaptive-test replay, proctoring
signals, quiz grading, peer skill recommendation and completion-risk models, all
expressed as DataFrame jobs that scale with the size of the logs.

Layout:
    sources    explicit schemas, table readers and file sinks
    functions  column expressions (3PL curves, ability grid, score scale, cosine)
    operators  DataFrame -> DataFrame building blocks per domain
    plans      end-to-end jobs: read tables from a folder, return a DataFrame
    streaming  Structured Streaming versions of the per-event jobs
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
