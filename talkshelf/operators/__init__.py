"""DataFrame-to-DataFrame building blocks of the catalog, lookup and like jobs."""
