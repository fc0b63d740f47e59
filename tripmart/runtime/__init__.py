"""What all jobs stand on: the session, shared working space and small file operations."""
