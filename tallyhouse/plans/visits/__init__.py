"""Changes to the visits table: JSON requests, CSV increments, exports and cleanup."""
