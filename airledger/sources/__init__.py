"""Readers and writers for input tables, CSV releases, raster files and published outputs."""
