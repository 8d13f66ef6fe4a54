"""Jobs: each function takes (spark, tables_dir), reads the tables it needs and returns its result.

``tables_dir`` is a folder of Parquet tables named ``<table>.parquet``.  Jobs
that write tables or keep checkpoints do so below the shared folder named by
``spark.checkpoint.dir``.
"""
