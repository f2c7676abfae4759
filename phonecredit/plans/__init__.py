"""Jobs and reports over named tables.

Every public function here takes ``(spark, base_dir)``: ``base_dir`` is the
folder holding the tables as ``<name>.parquet``. Functions return a lazy
``DataFrame``; those whose job writes sinks write them under a fresh folder in
the session's checkpoint root and return the rows read back.
"""
