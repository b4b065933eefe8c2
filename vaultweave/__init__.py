"""vaultweave: load JSON event streams into a hash-keyed Data Vault with Spark.

Layers:

* ``functions`` - column expressions: JSON field text, hash keys, id and time casts, event encoding.
* ``model`` - table schemas and the declarative hub, link and satellite specs of the vault.
* ``sources`` - readers and writers: stored tables, topic frames, outbox publishing, JDBC.
* ``operators`` - DataFrame -> DataFrame steps: stage parsing, loaders, rejects, history, reports.
* ``plans`` - jobs that run operators against stored tables: vault loads, catch-up, replay.
* ``streaming`` - Structured Streaming jobs: topic to stage, stage to vault, running counts.
"""

__version__ = "0.1.0"
