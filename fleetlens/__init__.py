"""fleetlens: Spark analytics for wind and solar fleet telemetry.

Subpackages: ``functions`` (Column expressions), ``sources`` (readers and writers),
``operators`` (DataFrame operators), ``plans`` (jobs over a folder of tables) and
``streaming`` (Structured Streaming jobs).
"""

__version__ = "0.1.0"
