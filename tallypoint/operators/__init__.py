"""DataFrame transformations used to build all jobs and queries."""
