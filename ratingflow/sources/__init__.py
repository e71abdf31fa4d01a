"""Where the job's inputs come from: topics, landing files, catalog, stored table."""
