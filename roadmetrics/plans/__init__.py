"""Multi-step jobs: reporting, file publishing, the dashboard feed and the full warehouse pipeline."""
