"""gridwise: spatial and space-time analytics on Spark DataFrames.

Subpackages:

* ``functions``: geometry and text parsing as Spark column expressions;
* ``sources``: loaders, readers with quarantine, and writers;
* ``operators``: range and nearest-neighbour queries, spatial joins, tilings
  and clustered layouts, polygon union, space-time hot spots;
* ``plans``: ready-made jobs over a folder of tables;
* ``streaming``: hot-spot counts and rankings kept current from a ride feed.
"""
