"""latewing: profile and predict a yes/no outcome in large tables with Spark.

Late flight arrivals are the worked example. Every operator is a function from
DataFrame to DataFrame built on the DataFrame, SQL and Spark ML APIs, so Catalyst
plans the work and nothing row-level passes through the Python driver.
"""

__version__ = "0.1.0"
