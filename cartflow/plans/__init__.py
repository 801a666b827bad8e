"""Jobs of the form ``job(spark, data_dir) -> DataFrame`` composed from the operators."""
