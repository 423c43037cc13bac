"""Jobs composed from the operators: snapshots, syncs, reports and models."""
