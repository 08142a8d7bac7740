"""Runtime utilities used by all jobs: shared file system access, scratch tables and Python tasks."""
