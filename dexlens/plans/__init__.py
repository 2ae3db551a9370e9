"""Jobs composed from the operators: the chain tables, marts, refreshes and backfills."""
