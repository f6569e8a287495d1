"""Predefined jobs. Each takes a SparkSession and a stored package's folder and returns a DataFrame.

Jobs that write data also take an `output` folder, which defaults to a new one in the shared
workspace. Jobs that can be expressed in SQL have an equivalent file of the same name alongside.
"""
