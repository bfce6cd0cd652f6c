"""Multi-job pipelines, each with a single entry point for a scheduler to call."""
