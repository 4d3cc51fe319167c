"""Whole jobs.  Each public function of ``(spark, data_dir)`` reads the
tables of a data folder, runs one job on Spark and returns its result as a
DataFrame.  Jobs that write tables keep them below the shared folder named
by ``spark.checkpoint.dir`` (see :mod:`staylens.session`)."""
