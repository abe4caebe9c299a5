"""Incremental jobs: tables kept current as rows stream in."""
