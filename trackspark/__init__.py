"""trackspark: Spark jobs that prepare, forecast and evaluate geographic tracks such as storm paths.

The package is a set of DataFrame-to-DataFrame operators (``trackspark.operators``), readers and
writers (``trackspark.sources``), column expressions (``trackspark.functions``), jobs over a
folder of tables (``trackspark.plans``) and streaming jobs over an observation feed
(``trackspark.streaming``).
"""

from trackspark.spec import TrackSpec

__all__ = ["TrackSpec"]
