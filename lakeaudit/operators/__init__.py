"""DataFrame -> DataFrame transformations: quality, CDC, lineage, hierarchies, files, profiles."""
