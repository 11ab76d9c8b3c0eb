"""Generic DataFrame operators, independent of the report schema.

* :mod:`.latest` keep the most recent row per key (skew-safe grouped ``max_by``)
* :mod:`.allocate` spread amounts over percentage share columns and sum per group
* :mod:`.compare` compare metrics between two periods per entity
* :mod:`.overlay` attach an update table and let its non-null values win
* :mod:`.spatial` points, polygons, projection and the point-in-polygon join
* :mod:`.stack` turn wide aggregate rows into long rows
"""
