"""Jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the tables
(``<folder>/<table>.parquet``), reads what it needs, runs the operators and
returns the result as a DataFrame.  Jobs that publish a table write it
under the session's shared folder and return what they wrote.
"""
