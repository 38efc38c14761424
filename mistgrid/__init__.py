"""mistgrid: density clustering of uncertain points on Spark.

A point is a probability distribution over unit grid cells. The package
reads, cleans, writes and generates such points, measures distances
between them, joins each to its neighbours, clusters them globally or per
slab, merges slab-local clusters and audits the results. Every operator
is a DataFrame program; nothing data-sized passes through the driver.

Subpackages:

* ``functions``  column expressions (cell parsing and formatting, decimals)
* ``sources``    readers, writers and the generator
* ``operators``  per-point work, distances, neighbours, clustering, audits
* ``plans``      ready-to-run jobs over a folder of tables
* ``streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
