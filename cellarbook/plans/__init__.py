"""The end-to-end batch job, and its individual steps as standalone jobs."""
