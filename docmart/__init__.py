"""docmart: semi-structured shop documents to clean warehouse tables and reporting marts, on Spark.

The library is organised by role:

- ``docmart.sources``   reading document exports, staged JSON, the published warehouse, sinks
- ``docmart.functions`` column expressions (JSON coercion, time arithmetic, device labels)
- ``docmart.operators`` reusable DataFrame -> DataFrame operators (keyed merge, keep-latest, graphs)
- ``docmart.plans``     the jobs: load, clean, marts and analytics over the merged tables
- ``docmart.streaming`` Structured Streaming forms of the load and of a few live counters
"""

__version__ = "0.1.0"
