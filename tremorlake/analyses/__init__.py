"""Reports on the catalog, stores and traffic, implemented as DataFrame transformations."""
