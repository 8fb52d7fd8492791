"""Population estimation from overlapping provider records on Apache Spark.

* ``session``, ``storage``, ``tables``: configuration, paths and table schemas.
* ``functions``: column expressions.
* ``operators``: DataFrame transformations that profile, deduplicate, tabulate and summarise.
* ``sources``: text readers and writers, and fault-tolerant table storage.
* ``model``: the N-mixture model of abundance under imperfect detection.
* ``plans``: end-to-end jobs and named queries over a table directory.
* ``streaming``: jobs that update results incrementally as files arrive.
* ``llm``: optional corpus preparation for language model training; no other subpackage depends on it.
"""

__version__ = "0.1.0"
