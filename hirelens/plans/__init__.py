"""Jobs over a folder of tables.

Each public function takes a ``SparkSession`` and the folder holding the tables as
``<name>.parquet`` and returns a DataFrame: ``reports`` for read-only reports,
``model_build`` for the layered models and their tests, ``quality_gate`` for the
cleaning runs, ``current_state`` for the vacancy upsert and ``parity`` for the migration
sign-off. Jobs that write outputs keep them under the session's shared folder.
"""
