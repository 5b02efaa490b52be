"""Job entry points.

A job takes a SparkSession and the input directory, and returns its main result as a DataFrame. Jobs that
write also take `output`, the warehouse root; if it is omitted, they create a warehouse in the cluster's shared
directory. The same modules define the jobs' steps, which take a `Warehouse` and DataFrames from any source.
"""
