"""Air-quality analytics on Spark: ground stations, weather grids, satellite rasters and fires."""

__version__ = "0.1.0"
