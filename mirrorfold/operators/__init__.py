"""DataFrame -> DataFrame operators: warehouse, quality, linkage, changes, registry."""
