"""Whole jobs: the layered refresh, versioned publishing, and runnable (session, folder) jobs."""
