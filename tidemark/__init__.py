"""tidemark: sentiment analytics for social-media posts and host telemetry on Apache Spark.

The library is a set of DataFrame-to-DataFrame operators (``tidemark.operators``), column
expression builders (``tidemark.functions``), readers and writers (``tidemark.sources``),
Structured Streaming jobs (``tidemark.streaming``) and ready-made queries over a folder of
tables (``tidemark.plans``).
"""

__version__ = "0.1.0"
