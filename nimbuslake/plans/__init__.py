"""End-to-end jobs: the incremental bronze-to-silver run and the named queries
that read the lake's tables from a folder."""
