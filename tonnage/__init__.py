"""Annual waste-facility report analytics on Spark.

Keeps the latest revision of each facility report, allocates tonnage to counties by
percentage shares, computes weighted material totals and recycling and recovery rates,
merges reports with a site directory, places sites in counties with a point-in-polygon
join, and compares years for validation. Jobs are in :mod:`tonnage.jobs`.
"""

__version__ = "0.1.0"
