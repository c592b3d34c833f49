"""DataFrame -> DataFrame building blocks of the archive, verify and purge cycle."""
