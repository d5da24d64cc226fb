"""Multi-step jobs: loading uploads, merging revisions, validating and publishing reports."""
