"""Built-in jobs. Each takes a SparkSession and a raw extract directory and returns a DataFrame.

Jobs that write use the warehouse at ``warehouse_dir``, defaulting to a new one in scratch space.
Jobs that can be expressed in SQL have a reference query in ``sql/<job>.sql``; tests compare the two.
"""
