"""Source file readers, and persistence of tables and manifests in shared storage."""
