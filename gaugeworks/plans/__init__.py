"""Predefined jobs over the network's stored tables.

Each job takes a SparkSession and the data directory, and returns a DataFrame. Jobs that persist
a table write it to a new directory under `spark.checkpoint.dir`; call the underlying operator
to write it elsewhere. If a job's result can be expressed in DuckDB SQL, a `.sql` file of the
same name is stored next to the job, and the tests compare the two results.
"""
