"""geoweave: 2D and 3D vector geometry as ordinary Spark columns.

A geometry is a nested struct column (see ``geoweave.functions.geometry.GEOM_DDL``).
Every public job takes DataFrames or table paths and returns a DataFrame whose
plan Catalyst optimizes and a cluster executes; geometry never passes through
the Spark driver.
"""

__all__ = ["GEOM_DDL"]

from geoweave.functions.geometry import GEOM_DDL
