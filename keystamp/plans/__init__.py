"""Named jobs over the input tables.

Every job is a function ``(spark, folder) -> DataFrame`` that reads the tables
it needs from ``folder`` and returns its result lazily; nothing is collected
to the driver.
"""
