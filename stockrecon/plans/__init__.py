"""End-to-end jobs: the sync cycle, publishing, ingestion, with their side effects."""
