"""Plans: the named jobs, each a function of (SparkSession, table folder) -> DataFrame."""
