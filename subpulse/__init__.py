"""subpulse: community-statistics harvesting, prompt building, embedding and
vector search as Spark DataFrame jobs.

Layout:

* ``functions``  column expressions (typed parsing, prompt text, vector maths)
  and the few Arrow UDF helpers (HTML parsing, literal decoding).
* ``sources``    scans and sinks: table reader, CSV, chunked post dumps,
  fetched-page log, partitioned writers, keyed stores.
* ``operators``  DataFrame -> DataFrame transformations, grouped by stage:
  harvest, records, prompts, vectors, retrieval, embedding, clustering.
* ``streaming``  Structured Streaming versions of the incremental jobs.
* ``plans``      end-to-end jobs taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
