"""Historical emissions by country, sector and species, from national inventories and gridded fire data."""

__version__ = "0.1.0"
