"""Compare dated snapshots of keyed indicator tables on Spark.

Joins a link spine and its feeds per snapshot date, lays each security's
indicators side by side across dates, reads indicator text as exact
numbers, marks every rise and fall against the previous snapshot, loads
landed CSV deliveries, and checks the feeds for what the report loses.
"""
