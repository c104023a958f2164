"""Jobs that modify a target: reset, migration, sync, pruning and appends."""
