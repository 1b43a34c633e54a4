"""Input table readers, CSV import and export, and output storage."""
