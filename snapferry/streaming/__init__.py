"""Long-running services that ingest polled rows, sync successive polls, and build feeds derived from them."""
