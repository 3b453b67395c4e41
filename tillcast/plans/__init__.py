"""Batch jobs.

Each job takes a SparkSession and either a `Source` or the input table directory, and returns a
DataFrame. Jobs that write also take an output directory, which defaults to a new directory under
`spark.checkpoint.dir`. `sql/` contains reference SQL for the jobs with exact results.
"""
