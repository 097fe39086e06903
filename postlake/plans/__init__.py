"""Plans: the lake's jobs and reports, each bound to tables read from a folder.

Every public function here takes ``(spark, root)`` where ``root`` is the
folder holding the tables as ``<name>.parquet``, reads what it needs and
returns a DataFrame. Jobs that write a lake stage it under a fresh folder of
the session's shared checkpoint folder and return what they read back.
"""
