"""DataFrame -> DataFrame operators: version handling, last-write-wins,
the field catalog, report rendering, flattening, merging and link graphs."""
